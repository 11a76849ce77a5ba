SELECT customer_state AS region, count(*) AS fact_rows, count(DISTINCT order_id) AS total_orders
FROM {{exact_order_facts}}
WHERE customer_state IS NOT NULL
GROUP BY ALL
