WITH per_order AS (
    SELECT o.order_id,
           count(DISTINCT [order_item_id]) FILTER (i.line_no IS NOT NULL) AS item_count,
           count(DISTINCT [payment_sequential]) FILTER (p.line_no IS NOT NULL) AS payment_count,
           count(*) AS joined,
           count(DISTINCT [order_item_id, payment_sequential]) AS kept
    FROM src_orders o
    LEFT JOIN src_customers USING (customer_id)
    LEFT JOIN src_order_items i USING (order_id)
    LEFT JOIN src_payments p USING (order_id)
    WHERE o.order_id IS NOT NULL
    GROUP BY ALL
)
SELECT item_count, payment_count, count(*) AS order_count, sum(joined)::BIGINT AS joined_rows,
       sum(kept)::BIGINT AS kept_rows
FROM per_order
GROUP BY ALL
