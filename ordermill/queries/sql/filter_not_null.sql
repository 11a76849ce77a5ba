SELECT line_no, order_id,
       order_purchase_timestamp
FROM {{measured_orders}}
WHERE order_purchase_timestamp IS NOT NULL
