SELECT customer_unique_id, total_sales, total_orders, avg_order_value
FROM {{sales_summary}}
