SELECT line_no, order_id,
       order_purchase_timestamp, order_delivered_customer_date, delivery_days
FROM {{measured_orders}}
