WITH counted AS (
    SELECT purchased_at::DATE AS bought, customer_unique_id, paid FROM {{exact_ledger}}
), calendar AS (
    SELECT unnest(generate_series(min(bought), max(bought), INTERVAL 1 DAY))::DATE AS sales_day
    FROM counted
)
SELECT sales_day, count(*) FILTER (bought = sales_day) AS order_count,
       coalesce(sum(paid) FILTER (bought = sales_day), 0)::DOUBLE AS total_sales,
       coalesce(sum(paid) FILTER (bought > sales_day - 7), 0)::DOUBLE AS sales_7d,
       coalesce(sum(paid), 0)::DOUBLE AS sales_28d,
       count(DISTINCT customer_unique_id) AS customers_28d
FROM calendar LEFT JOIN counted ON bought BETWEEN sales_day - 27 AND sales_day
GROUP BY ALL
