SELECT customer_unique_id, plain.region, formatted.region AS shown
FROM {{sales_summary}} plain JOIN {{formatted_sales}} formatted USING (customer_unique_id)
