WITH counted AS (
    SELECT region, purchased_at::DATE AS bought, estimated_at::DATE AS due,
           coalesce(delivered_at::DATE, 'infinity'::DATE) AS closed
    FROM {{exact_ledger}}
    WHERE region IS NOT NULL AND purchased_at IS NOT NULL
      AND (delivered_at IS NOT NULL OR is_pending = 1)
), calendar AS (
    SELECT region, unnest((
        SELECT generate_series(min(bought), max(bought), INTERVAL 1 DAY) FROM counted
    ))::DATE AS backlog_day
    FROM (SELECT DISTINCT region FROM counted)
)
SELECT c.region, backlog_day, count(bought) AS open_orders,
       count(*) FILTER (due <= backlog_day) AS overdue_orders
FROM calendar c
LEFT JOIN counted o ON o.region = c.region AND bought <= backlog_day AND closed > backlog_day
GROUP BY ALL
