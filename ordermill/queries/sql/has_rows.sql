SELECT DISTINCT customer_state AS region,
       customer_state IN (SELECT region FROM {{revenue_by_region}}) AS has_rows
FROM src_customers
WHERE customer_state IS NOT NULL
