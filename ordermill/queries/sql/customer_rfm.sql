WITH people AS (
    SELECT customer_unique_id,
           date_diff('microsecond', last_order_date, max(last_order_date) OVER ()) // 86400000000
               AS recency_days,
           total_orders, total_sales
    FROM {{sales_summary}}
    WHERE last_order_date IS NOT NULL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // count(*) OVER ())::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_sales) - 1) // count(*) OVER ())::INT AS monetary_score
FROM people
