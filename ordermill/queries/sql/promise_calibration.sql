WITH sorted AS (
    SELECT region, count(*) AS n, 100 * avg(1 - is_late) AS percent_on_time,
           list_sort(list(ceil(date_diff('microsecond', estimated_at, delivered_at) / 86400e6)))
               AS days_late
    FROM {{exact_ledger}}
    WHERE region IS NOT NULL AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL
    GROUP BY ALL
)
SELECT region, n AS order_count, percent_on_time,
       days_late[(n * 95 + 99) // 100]::BIGINT AS days_to_add
FROM sorted
