SELECT file_name, txt['order_id'] AS order_id, whole['order_item_id'] AS order_item_id,
       txt['product_id'] AS product_id, txt['seller_id'] AS seller_id,
       {{time limit_text}} AS shipping_limit_date,
       money['price'] AS price, money['freight_value'] AS freight_value
FROM (SELECT *, txt['shipping_limit_date'] AS limit_text FROM {{csv_values}})
WHERE source_name = 'order_items'
