SELECT 'orders' AS source_name, count(*) AS row_count, count(order_id) AS rows_with_id FROM src_orders
UNION ALL
SELECT 'customers', count(*), count(customer_id) FROM src_customers
UNION ALL
SELECT 'order_items', count(*), count(order_id) FROM src_order_items
UNION ALL
SELECT 'order_payments', count(*), count(order_id) FROM src_payments
