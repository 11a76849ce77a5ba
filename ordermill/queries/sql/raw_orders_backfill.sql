WITH both_states AS (
    SELECT false AS is_after, * FROM {{raw_orders}}
    UNION ALL
    SELECT true, * FROM {{updated_raw_orders}}
), changed AS (
    SELECT order_id FROM order_updates UNION SELECT order_id FROM payment_updates
)
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS sales_month,
       count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       coalesce(sum(payment_value::DECIMAL(18, 2)) FILTER (is_after), 0)::DOUBLE AS payment_total,
       count(changed.order_id) > 0 AS touched
FROM both_states LEFT JOIN changed ON changed.order_id = both_states.order_id
GROUP BY ALL
