WITH updated AS {{updated_orders}}
SELECT o.* EXCLUDE (line_no), changed_at
FROM (WITH src_orders AS (FROM updated) FROM {{typed_orders}}) o JOIN updated USING (line_no)
WHERE o.order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY line_no) = 1
