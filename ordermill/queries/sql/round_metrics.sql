SELECT region, avg_delivery_days, percent_late, percent_pending
FROM {{delivery_report}}
