SELECT *,
       order_delivered_customer_date::DATE - order_purchase_timestamp::DATE
           - (order_delivered_customer_date::TIME < order_purchase_timestamp::TIME)::INT
           AS delivery_days,
       (order_delivered_customer_date IS NOT NULL)::INT AS is_delivered,
       coalesce(order_delivered_customer_date > order_estimated_delivery_date, false)::INT AS is_late,
       (order_delivered_customer_date IS NULL
        AND coalesce(order_status, '') NOT IN ('delivered', 'canceled', 'unavailable'))::INT AS is_pending
FROM {{typed_orders}}
