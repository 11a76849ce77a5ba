SELECT o.* EXCLUDE (line_no),
       c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city, c.customer_state,
       i.order_item_id, i.product_id, i.seller_id,
       {{time shipping_limit_date}} AS shipping_limit_date,
       coalesce(i.price, 0) AS price, coalesce(i.freight_value, 0) AS freight_value,
       p.payment_sequential, p.payment_type, p.payment_installments,
       coalesce(p.payment_value, 0) AS payment_value
FROM {{typed_orders}} o
LEFT JOIN src_customers c ON c.customer_id = o.customer_id
LEFT JOIN src_order_items i ON i.order_id = o.order_id
LEFT JOIN src_payments p ON p.order_id = o.order_id
QUALIFY row_number() OVER (PARTITION BY o.order_id, i.order_item_id, p.payment_sequential
                           ORDER BY o.line_no, c.line_no, i.line_no, p.line_no) = 1
