SELECT ['region_month', 'region', 'month', 'all'][grouping(region, sales_month) + 1] AS grain,
       region, sales_month, count(*) AS order_count,
       count(DISTINCT customer_unique_id) AS customer_count,
       sum(paid)::DOUBLE AS total_sales, sum(paid)::DOUBLE / count(*) AS avg_order_value
FROM {{exact_ledger}}
GROUP BY CUBE (region, sales_month)
HAVING count(*) > 0
