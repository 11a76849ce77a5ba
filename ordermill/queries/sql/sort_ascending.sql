SELECT * FROM {{sum_by_month}} ORDER BY time
