WITH steps AS (
    SELECT if(is_deleted, 'deleted', order_status) AS from_status,
           lead(from_status) OVER (PARTITION BY order_id ORDER BY period_no) AS to_status,
           valid_from, valid_to
    FROM {{order_status_history}}
)
SELECT from_status, to_status, count(*) AS transition_count,
       avg(date_diff('microsecond', valid_from, valid_to) / 3600e6) AS avg_hours
FROM steps
WHERE valid_to IS NOT NULL
GROUP BY ALL
