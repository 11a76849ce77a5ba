SELECT * RENAME (customer_state AS region) FROM src_customers
