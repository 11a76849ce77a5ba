WITH facts AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS time, sum(payment_value) AS paid
    FROM {{exact_order_facts}}
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY ALL
)
SELECT time, paid::DOUBLE AS total_sales, coalesce(shown.total_sales, 0) AS dashboard_sales,
       (dashboard_sales::DECIMAL(28, 2) - paid)::DOUBLE AS overcount
FROM facts LEFT JOIN {{monthly_sales}} shown USING (time)
