SELECT line_no, order_id,
       order_purchase_timestamp, date_trunc('month', order_purchase_timestamp)::DATE AS time
FROM {{measured_orders}}
