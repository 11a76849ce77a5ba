SELECT 'monthly_sales' AS panel, row_number() OVER (ORDER BY time) AS row_no,
       time::VARCHAR AS label, total_sales AS amount
FROM {{monthly_sales}}
UNION ALL
SELECT 'top_customers', row_number() OVER (ORDER BY total_sales DESC, customer_unique_id), *
FROM {{top_customers}}
UNION ALL
SELECT 'revenue_by_region', row_number() OVER (ORDER BY total_sales DESC, region), *
FROM {{revenue_by_region}}
UNION ALL
SELECT 'delivery_report', row_number() OVER (ORDER BY delivered_count DESC, region), region,
       delivered_count
FROM {{delivery_performance}}
