WITH mix AS (
    SELECT sales_month, payment_type, count(*) AS payment_count,
           count(DISTINCT order_id) AS order_count, coalesce(sum(payment_value), 0) AS paid,
           avg(payment_installments) AS avg_installments
    FROM {{first_payments}} JOIN {{first_orders}} USING (order_id)
    WHERE sales_month IS NOT NULL
    GROUP BY ALL
)
SELECT sales_month, payment_type, payment_count, order_count, paid::DOUBLE AS total_paid,
       100 * paid / nullif(sum(paid) OVER (PARTITION BY sales_month), 0) AS percent_of_month,
       avg_installments
FROM mix
