WITH ranked AS (
    SELECT total_sales, row_number() OVER best AS place, sum(total_sales) OVER best AS so_far,
           sum(total_sales) OVER () AS overall
    FROM {{exact_sales_summary}}
    WINDOW best AS (ORDER BY total_sales DESC, customer_unique_id)
), steps AS (
    SELECT p::INT AS top_percent, ((SELECT count(*) FROM ranked) * p + 99) // 100 AS customer_count
    FROM range(1, 101) percents(p)
)
SELECT top_percent, customer_count, total_sales::DOUBLE AS min_sales,
       so_far::DOUBLE AS cumulative_sales, 100 * so_far / nullif(overall, 0) AS cumulative_percent
FROM steps JOIN ranked ON place = customer_count
