WITH ledger AS {{exact_ledger}},
followed AS (
    SELECT d.order_id, d.region, d.is_late,
           min(date_diff('microsecond', d.delivered_at, p.purchased_at)) / 86400e6 AS wait
    FROM ledger d
    LEFT JOIN ledger p
        ON p.customer_unique_id = d.customer_unique_id AND p.order_id <> d.order_id
        AND p.purchased_at > d.delivered_at AND p.purchased_at <= d.delivered_at + INTERVAL 90 DAY
    WHERE d.customer_unique_id IS NOT NULL AND d.region IS NOT NULL AND d.estimated_at IS NOT NULL
      AND d.delivered_at + INTERVAL 90 DAY <= (SELECT max(purchased_at) FROM ledger)
    GROUP BY ALL
)
SELECT region, is_late, count(*) AS delivery_count, count(wait) AS repurchase_count,
       100 * count(wait) / count(*) AS repurchase_percent, avg(wait) AS avg_days_to_next
FROM followed
GROUP BY ALL
