SELECT order_id, order_item_id, payment_sequential, price, freight_value, payment_value
FROM {{raw_orders}}
