WITH in_cents AS (
    SELECT *, (total_sales * 100)::BIGINT AS total,
           coalesce(sign(total) * ((2 * abs(total) + total_orders) // nullif(2 * total_orders, 0)), 0)
               AS average
    FROM {{exact_sales_summary}}
)
SELECT customer_unique_id,
       (row_number() OVER (ORDER BY total DESC, customer_unique_id))::INT AS row_no,
       customer_unique_id[:12] || '...' AS short_id,
       coalesce(nullif(region, ''), 'N/A') AS region,
       total_orders,
       format('{}${:,}.{:02d}', if(total < 0, '-', ''), abs(total) // 100, abs(total) % 100)
           AS total_sales,
       format('{}${:,}.{:02d}', if(average < 0, '-', ''), abs(average) // 100, abs(average) % 100)
           AS avg_order_value,
       coalesce(strftime(last_order_date, '%-m/%-d/%Y'), 'N/A') AS last_order_date
FROM in_cents
