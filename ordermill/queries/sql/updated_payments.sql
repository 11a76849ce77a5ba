WITH latest AS (
    SELECT * FROM payment_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id, payment_sequential ORDER BY changed_at DESC, change_no DESC) = 1
)
SELECT * FROM src_payments p ANTI JOIN latest v
    ON p.order_id = v.order_id AND p.payment_sequential IS NOT DISTINCT FROM v.payment_sequential
UNION ALL BY NAME
SELECT change_no + (1::HUGEINT << 64) AS line_no, * EXCLUDE (change_no, is_deleted)
FROM latest WHERE is_deleted IS NOT TRUE
