SELECT customer_unique_id, total_sales
FROM {{sales_summary}}
