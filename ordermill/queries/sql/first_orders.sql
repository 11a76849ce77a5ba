SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS sales_month
FROM {{measured_orders}}
WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY line_no) = 1
