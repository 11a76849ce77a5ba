SELECT customer_unique_id, total_orders
FROM {{sales_summary}}
ORDER BY total_orders DESC, customer_unique_id
LIMIT 10
