WITH latest AS (
    SELECT * FROM order_updates WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY changed_at DESC, change_no DESC) = 1
)
SELECT * FROM src_orders ANTI JOIN latest USING (order_id)
UNION ALL BY NAME
SELECT change_no + (1::HUGEINT << 64) AS line_no, * EXCLUDE (change_no, is_deleted)
FROM latest WHERE is_deleted IS NOT TRUE
