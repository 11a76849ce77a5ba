SELECT order_id, order_status, order_item_id, product_id, price::DOUBLE AS price
FROM {{first_orders}} LEFT JOIN {{first_items}} USING (order_id)
