SELECT * EXCLUDE (line_no) REPLACE (payment_value::DOUBLE AS payment_value)
FROM {{updated_payments}}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY line_no) = 1
