SELECT customer_unique_id, region, total_sales
FROM {{sales_summary}}
