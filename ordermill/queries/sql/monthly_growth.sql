WITH counted AS (
    SELECT * FROM {{exact_ledger}} WHERE region IS NOT NULL AND sales_month IS NOT NULL
), calendar AS (
    SELECT region, unnest(generate_series(
        min(sales_month), (SELECT max(sales_month) FROM counted), INTERVAL 1 MONTH))::DATE AS sales_month
    FROM counted GROUP BY region
), monthly AS (
    SELECT region, sales_month, coalesce(sum(paid), 0) AS sales
    FROM calendar LEFT JOIN counted USING (region, sales_month)
    GROUP BY ALL
)
SELECT region, sales_month, sales::DOUBLE AS total_sales,
       (sum(sales) OVER w)::DOUBLE AS running_sales,
       100 * (sales - lag(sales, 1) OVER w) / nullif(lag(sales, 1) OVER w, 0) AS month_growth,
       100 * (sales - lag(sales, 12) OVER w) / nullif(lag(sales, 12) OVER w, 0) AS year_growth
FROM monthly
WINDOW w AS (PARTITION BY region ORDER BY sales_month)
