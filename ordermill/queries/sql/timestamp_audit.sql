WITH names AS (
    SELECT unnest(['order_purchase_timestamp', 'order_approved_at', 'order_delivered_carrier_date',
                   'order_delivered_customer_date', 'order_estimated_delivery_date',
                   'shipping_limit_date']) AS column_name
), cells AS (
    SELECT line_no, column_name, cell
    FROM src_orders UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT line_no, 'shipping_limit_date', shipping_limit_date FROM src_order_items
)
SELECT column_name, count(line_no) - count(cell) AS null_count,
       count(cell) - count(parsed) AS invalid_count, count(parsed) AS valid_count,
       min(parsed) AS earliest, max(parsed) AS latest
FROM names LEFT JOIN (SELECT *, {{time cell}} AS parsed FROM cells) USING (column_name)
GROUP BY ALL
