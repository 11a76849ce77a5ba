WITH sorted AS (
    SELECT region, count(*) AS n, list(delivery_days ORDER BY delivery_days) AS days
    FROM {{exact_ledger}}
    WHERE region IS NOT NULL AND delivery_days IS NOT NULL
    GROUP BY ALL
)
SELECT region, n AS order_count, days[1] AS min_days, days[(n * 50 + 99) // 100] AS p50_days,
       days[(n * 90 + 99) // 100] AS p90_days, days[(n * 99 + 99) // 100] AS p99_days,
       days[n] AS max_days
FROM sorted
