SELECT line_no, order_id,
       order_status, order_delivered_customer_date, is_pending
FROM {{measured_orders}}
