SELECT region, delivered_count, pending_count, total_late
FROM {{delivery_performance}}
