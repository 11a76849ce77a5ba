SELECT * REPLACE ({{time shipping_limit_date}} AS shipping_limit_date)
FROM src_order_items
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY line_no) = 1
