SELECT customer_unique_id, total_sales FROM {{sales_all_pages}} WHERE page = 2 ORDER BY sales_rank
