SELECT 'raw_orders' AS table_name, count(*) AS row_count, count(DISTINCT order_id) AS order_count,
       coalesce(sum(payment_value), 0)::DOUBLE AS sales_total
FROM {{exact_raw_orders}}
UNION ALL
SELECT 'sales_summary', count(*), coalesce(sum(total_orders), 0)::BIGINT,
       coalesce(sum(total_sales), 0)::DOUBLE
FROM {{exact_sales_summary}}
UNION ALL
SELECT 'delivery_performance', count(*), coalesce(sum(total_orders), 0)::BIGINT, NULL
FROM {{delivery_performance}}
