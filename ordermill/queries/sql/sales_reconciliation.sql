WITH weights AS (
    SELECT order_id, count(customer_unique_id) AS weight
    FROM src_orders LEFT JOIN src_customers USING (customer_id)
    GROUP BY ALL
)
SELECT CASE WHEN weight IS NULL THEN 'no_order' WHEN weight = 0 THEN 'no_person'
            WHEN weight = 1 THEN 'counted_once' ELSE 'counted_repeatedly' END AS bucket,
       count(*) AS payment_rows,
       coalesce(sum(payment_value), 0)::DOUBLE AS payment_total,
       coalesce(sum(payment_value * weight), 0)::DOUBLE AS summary_total
FROM src_payments LEFT JOIN weights USING (order_id)
GROUP BY ALL
