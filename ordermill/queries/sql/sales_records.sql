SELECT * EXCLUDE (last_order_date), last_order_date FROM {{sales_summary}}
