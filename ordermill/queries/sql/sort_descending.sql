SELECT region, delivered_count
FROM {{delivery_performance}}
ORDER BY delivered_count DESC, region
