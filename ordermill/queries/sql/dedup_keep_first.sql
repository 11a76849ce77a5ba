SELECT order_id, order_item_id, payment_sequential, order_status, customer_state, product_id,
       payment_type
FROM {{exact_raw_orders}}
