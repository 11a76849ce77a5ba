SELECT order_id, coalesce(sum(payment_value), 0)::DOUBLE AS payment_value
FROM src_payments
WHERE order_id IS NOT NULL
GROUP BY ALL
