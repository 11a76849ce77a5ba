WITH customers AS (
    SELECT row_number() OVER (ORDER BY customer_id) AS customer_key, *
    FROM {{first_customers}} WHERE customer_id IS NOT NULL
), products AS (
    SELECT row_number() OVER (ORDER BY product_id) AS product_key, product_id
    FROM src_order_items WHERE product_id IS NOT NULL GROUP BY product_id
), sellers AS (
    SELECT row_number() OVER (ORDER BY seller_id) AS seller_key, seller_id
    FROM src_order_items WHERE seller_id IS NOT NULL GROUP BY seller_id
), facts AS (
    SELECT 'item' AS fact, order_id, order_item_id AS fact_number, product_id, seller_id,
           coalesce(price, 0) + coalesce(freight_value, 0) AS amount
    FROM {{first_items}}
    UNION ALL
    SELECT 'payment', order_id, payment_sequential, NULL, NULL, coalesce(payment_value, 0)
    FROM {{first_payments}}
)
SELECT fact, order_id, fact_number, order_purchase_timestamp::DATE AS purchase_day,
       coalesce(customer_key, 0) AS customer_key, c.customer_id, customer_unique_id, region,
       coalesce(product_key, 0) AS product_key, product_id,
       coalesce(seller_key, 0) AS seller_key, seller_id, amount::DOUBLE AS amount
FROM facts
JOIN {{first_orders}} o USING (order_id)
LEFT JOIN customers c ON c.customer_id = o.customer_id
LEFT JOIN products USING (product_id)
LEFT JOIN sellers USING (seller_id)
