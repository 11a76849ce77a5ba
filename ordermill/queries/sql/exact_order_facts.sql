SELECT o.*, c.line_no AS customer_line_no, c.customer_unique_id, c.customer_state,
       coalesce(p.paid, 0) AS payment_value
FROM {{measured_orders}} o
LEFT JOIN src_customers c USING (customer_id)
LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM src_payments GROUP BY ALL) p
    USING (order_id)
