SELECT customer_unique_id, plain.total_sales, formatted.total_sales AS shown
FROM {{sales_summary}} plain JOIN {{formatted_sales}} formatted USING (customer_unique_id)
