SELECT line_no, order_id,
       order_status, order_delivered_customer_date, is_delivered
FROM {{measured_orders}}
