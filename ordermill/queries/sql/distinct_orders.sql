SELECT customer_unique_id, total_orders
FROM {{sales_summary}}
