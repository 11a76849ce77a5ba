WITH items AS (
    SELECT order_id, count(*) AS n, sum(price) AS price, sum(freight_value) AS freight
    FROM {{first_items}} GROUP BY ALL
), payments AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS paid FROM {{first_payments}} GROUP BY ALL
)
SELECT order_id, customer_unique_id, region, order_status,
       order_purchase_timestamp AS purchased_at,
       order_delivered_customer_date AS delivered_at,
       order_estimated_delivery_date AS estimated_at,
       coalesce(items.n, 0) AS item_count, coalesce(payments.n, 0) AS payment_count,
       coalesce(price, 0) AS price_total, coalesce(freight, 0) AS freight_total,
       coalesce(paid, 0) AS paid, delivery_days, is_late, is_pending, sales_month
FROM {{first_orders}}
LEFT JOIN {{first_customers}} USING (customer_id)
LEFT JOIN items USING (order_id)
LEFT JOIN payments USING (order_id)
