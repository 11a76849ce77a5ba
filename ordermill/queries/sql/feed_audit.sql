WITH delivered AS (
    SELECT 'order_updates' AS feed, change_no, changed_at, is_deleted, order_id FROM order_updates
    UNION ALL
    SELECT 'payment_updates', change_no, changed_at, is_deleted, order_id FROM payment_updates
), lagged AS (
    SELECT *, date_diff('microsecond', changed_at,
                        max(changed_at) OVER (PARTITION BY feed ORDER BY change_no)) AS behind
    FROM delivered
)
SELECT feed, count(DISTINCT change_no) AS version_count, count(*) - version_count AS redeliveries,
       count(DISTINCT change_no) FILTER (order_id IS NULL) AS keyless_versions,
       count(DISTINCT change_no) FILTER (is_deleted) AS deletions,
       count(DISTINCT change_no) FILTER (behind > 0) AS out_of_order,
       max(behind) / 3600e6 AS max_lag_hours
FROM lagged
GROUP BY feed
