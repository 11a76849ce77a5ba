SELECT line_no, order_id, coalesce(payment_value, 0) AS payment_value
FROM src_orders LEFT JOIN {{payments_per_order}} USING (order_id)
