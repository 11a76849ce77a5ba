SELECT order_id, order_item_id, payment_sequential, payment_value FROM {{raw_orders}}
