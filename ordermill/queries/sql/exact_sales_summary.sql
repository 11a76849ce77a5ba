SELECT customer_unique_id,
       first(customer_id ORDER BY line_no, customer_line_no) AS customer_id,
       first(customer_state ORDER BY line_no, customer_line_no)
           FILTER (customer_state IS NOT NULL) AS region,
       count(DISTINCT order_id) AS total_orders,
       sum(payment_value) AS total_sales,
       max(order_purchase_timestamp) AS last_order_date,
       coalesce(total_sales::DOUBLE / nullif(total_orders, 0), 0) AS avg_order_value
FROM {{exact_order_facts}}
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
