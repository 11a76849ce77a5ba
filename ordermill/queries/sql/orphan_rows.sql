SELECT 'order_without_customer' AS problem, line_no, customer_id AS unmatched_id
FROM src_orders ANTI JOIN src_customers USING (customer_id)
UNION ALL
SELECT 'order_without_items', line_no, order_id
FROM src_orders ANTI JOIN src_order_items USING (order_id)
UNION ALL
SELECT 'order_without_payments', line_no, order_id
FROM src_orders ANTI JOIN src_payments USING (order_id)
UNION ALL
SELECT 'customer_without_order', line_no, customer_id
FROM src_customers ANTI JOIN src_orders USING (customer_id)
UNION ALL
SELECT 'item_without_order', line_no, order_id
FROM src_order_items ANTI JOIN src_orders USING (order_id)
UNION ALL
SELECT 'payment_without_order', line_no, order_id
FROM src_payments ANTI JOIN src_orders USING (order_id)
