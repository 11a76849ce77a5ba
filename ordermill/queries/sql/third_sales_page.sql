SELECT * FROM {{sales_records}} ORDER BY total_sales DESC, customer_unique_id LIMIT 10 OFFSET 20
