SELECT order_id, customer_id, customer_unique_id, customer_state, order_status,
       order_purchase_timestamp, order_delivered_customer_date, order_estimated_delivery_date,
       payment_value::DOUBLE AS payment_value, delivery_days, is_delivered, is_late, is_pending
FROM {{exact_order_facts}}
