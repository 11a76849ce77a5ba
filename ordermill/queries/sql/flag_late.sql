SELECT line_no, order_id,
       order_delivered_customer_date, order_estimated_delivery_date, is_late
FROM {{measured_orders}}
