SELECT customer_state AS region,
       count(DISTINCT order_id) AS total_orders,
       sum(is_delivered)::BIGINT AS delivered_count,
       sum(is_pending)::BIGINT AS pending_count,
       avg(delivery_days) AS avg_delivery_days,
       sum(is_late)::BIGINT AS total_late,
       coalesce(total_late / nullif(delivered_count, 0) * 100, 0) AS percent_late,
       coalesce(pending_count / nullif(total_orders, 0) * 100, 0) AS percent_pending
FROM {{exact_order_facts}}
WHERE customer_state IS NOT NULL
GROUP BY customer_state
