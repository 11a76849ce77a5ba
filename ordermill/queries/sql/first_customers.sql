SELECT customer_id, customer_unique_id, customer_state AS region
FROM src_customers
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY line_no) = 1
