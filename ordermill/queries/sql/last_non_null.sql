SELECT 'top_customers' AS panel,
       last(customer_unique_id ORDER BY t.total_sales DESC, customer_unique_id) AS label,
       min(t.total_sales) AS total_sales
FROM {{top_customers}} t
UNION ALL
SELECT 'revenue_by_region', last(region ORDER BY total_sales DESC, region), min(total_sales)
FROM {{revenue_by_region}}
