SELECT customer_unique_id, customer_id, region
FROM {{sales_summary}}
