WITH keyed AS (
    SELECT 'src_orders' AS table_name, order_id AS key_id, NULL::INT AS key_number, * FROM src_orders
    UNION ALL BY NAME
    SELECT 'src_customers' AS table_name, customer_id AS key_id, * FROM src_customers
    UNION ALL BY NAME
    SELECT 'src_order_items' AS table_name, order_id AS key_id, order_item_id AS key_number, *
    FROM src_order_items
    UNION ALL BY NAME
    SELECT 'src_payments' AS table_name, order_id AS key_id, payment_sequential AS key_number, *
    FROM src_payments
), versions AS (
    SELECT * EXCLUDE (line_no), count(*) AS n, min(line_no) AS first_no FROM keyed GROUP BY ALL
)
SELECT table_name, key_id, key_number, sum(n)::BIGINT AS row_count, count(*) AS version_count,
       min(first_no) AS first_line_no
FROM versions
WHERE key_id IS NOT NULL
GROUP BY ALL
HAVING sum(n) > 1
