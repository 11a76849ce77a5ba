SELECT seller_id, count(*) AS item_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(price), 0)::DOUBLE AS revenue, coalesce(sum(freight_value), 0)::DOUBLE AS freight,
       count(*) FILTER (order_delivered_carrier_date > shipping_limit_date) AS shipped_late_items,
       count(DISTINCT order_id) FILTER (is_delivered = 1) AS delivered_orders,
       count(DISTINCT order_id) FILTER (is_late = 1) AS late_orders,
       coalesce(100 * late_orders / nullif(delivered_orders, 0), 0) AS percent_late
FROM {{first_items}} JOIN {{first_orders}} USING (order_id)
WHERE seller_id IS NOT NULL
GROUP BY seller_id
