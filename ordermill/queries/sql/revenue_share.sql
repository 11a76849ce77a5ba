SELECT region, sum(s.total_sales)::DOUBLE AS total_sales,
       100 * sum(s.total_sales) / nullif(sum(sum(s.total_sales)) OVER (), 0) AS percent_share
FROM {{exact_sales_summary}} s
WHERE region IS NOT NULL
GROUP BY region
