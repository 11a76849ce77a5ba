SELECT region,
       (row_number() OVER (PARTITION BY region ORDER BY s.total_sales DESC, customer_unique_id))::INT
           AS sales_rank,
       customer_unique_id, s.total_sales::DOUBLE AS total_sales,
       100 * s.total_sales / nullif(sum(s.total_sales) OVER (PARTITION BY region), 0)
           AS percent_of_region
FROM {{exact_sales_summary}} s
WHERE region IS NOT NULL
QUALIFY sales_rank <= 10
