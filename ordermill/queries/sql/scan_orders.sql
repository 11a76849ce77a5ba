WITH src_orders AS (
    SELECT file_name AS line_no, txt['order_id'] AS order_id, txt['customer_id'] AS customer_id,
           txt['order_status'] AS order_status,
           txt['order_purchase_timestamp'] AS order_purchase_timestamp,
           txt['order_approved_at'] AS order_approved_at,
           txt['order_delivered_carrier_date'] AS order_delivered_carrier_date,
           txt['order_delivered_customer_date'] AS order_delivered_customer_date,
           txt['order_estimated_delivery_date'] AS order_estimated_delivery_date
    FROM {{csv_values}}
    WHERE source_name = 'orders'
)
SELECT * RENAME (line_no AS file_name) FROM {{typed_orders}}
