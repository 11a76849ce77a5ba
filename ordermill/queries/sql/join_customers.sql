SELECT line_no, order_id, customer_id, customer_unique_id, customer_state
FROM {{exact_order_facts}}
