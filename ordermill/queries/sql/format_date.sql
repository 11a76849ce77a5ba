SELECT customer_unique_id, plain.last_order_date, formatted.last_order_date AS shown
FROM {{sales_summary}} plain JOIN {{formatted_sales}} formatted USING (customer_unique_id)
