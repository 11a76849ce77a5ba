SELECT region, percent_late, percent_pending
FROM {{delivery_performance}}
