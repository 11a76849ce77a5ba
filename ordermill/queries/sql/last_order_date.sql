SELECT customer_unique_id, last_order_date
FROM {{sales_summary}}
