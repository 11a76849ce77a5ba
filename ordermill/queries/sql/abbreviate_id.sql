SELECT customer_unique_id, short_id FROM {{formatted_sales}}
