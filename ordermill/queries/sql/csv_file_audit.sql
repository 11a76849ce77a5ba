WITH declared(source_name, expected) AS (VALUES
    ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city',
                   'customer_state']),
    ('orders', ['order_id', 'customer_id', 'order_status', 'order_purchase_timestamp',
                'order_approved_at', 'order_delivered_carrier_date',
                'order_delivered_customer_date', 'order_estimated_delivery_date']),
    ('order_items', ['order_id', 'order_item_id', 'product_id', 'seller_id', 'shipping_limit_date',
                     'price', 'freight_value']),
    ('order_payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments',
                        'payment_value'])
), files AS (
    SELECT source_name, file_name, header, coalesce(expected, []) AS wanted,
           count(*) FILTER (kind = 'complete') AS complete_lines,
           count(*) FILTER (kind = 'short') AS short_lines,
           count(*) FILTER (kind = 'malformed') AS malformed_lines,
           count(*) FILTER (kind = 'empty') AS empty_lines
    FROM {{split_lines}} LEFT JOIN declared USING (source_name)
    GROUP BY ALL
)
SELECT * EXCLUDE (header, wanted),
       coalesce(array_to_string(
           list_sort([n FOR n IN wanted IF NOT list_contains(header, n)]), ','), '') AS missing_columns,
       coalesce(array_to_string(
           list_sort(list_distinct([n FOR n IN header IF NOT list_contains(wanted, n)])), ','), '')
           AS extra_columns
FROM files
