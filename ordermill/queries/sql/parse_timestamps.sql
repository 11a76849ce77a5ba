SELECT order_id, order_item_id, payment_sequential, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date,
       shipping_limit_date
FROM {{exact_raw_orders}}
