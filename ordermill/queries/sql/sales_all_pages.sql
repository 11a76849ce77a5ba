SELECT customer_unique_id, total_sales,
       row_number() OVER (ORDER BY total_sales DESC, customer_unique_id) AS sales_rank,
       (sales_rank - 1) // 100 + 1 AS page,
       ((sales_rank - 1) % 100 + 1)::INT AS row_on_page
FROM {{sales_summary}}
