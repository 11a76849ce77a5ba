SELECT region, sales_month, count(*) AS total_orders, count(delivered_at) AS delivered_count,
       sum(is_pending)::BIGINT AS pending_count, sum(is_late)::BIGINT AS total_late,
       avg(delivery_days) AS avg_delivery_days,
       coalesce(100 * total_late / nullif(delivered_count, 0), 0) AS percent_late,
       100 * pending_count / total_orders AS percent_pending
FROM {{exact_ledger}}
WHERE region IS NOT NULL AND sales_month IS NOT NULL
GROUP BY region, sales_month
