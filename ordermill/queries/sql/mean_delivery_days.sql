SELECT region, avg_delivery_days
FROM {{delivery_performance}}
