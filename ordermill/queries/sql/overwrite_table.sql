SELECT * FROM {{delivery_performance}}
