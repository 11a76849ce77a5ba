SELECT date_trunc('month', order_purchase_timestamp)::DATE AS time,
       coalesce(sum(payment_value), 0)::DOUBLE AS total_sales
FROM {{typed_orders}} LEFT JOIN src_payments USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY ALL
