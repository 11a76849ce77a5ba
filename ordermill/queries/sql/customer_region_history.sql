WITH moves AS (
    SELECT *, region IS DISTINCT FROM lag(region) OVER (
        PARTITION BY customer_unique_id ORDER BY purchased_at, order_id) AS moved
    FROM {{exact_ledger}}
    WHERE customer_unique_id IS NOT NULL AND region IS NOT NULL AND purchased_at IS NOT NULL
), numbered AS (
    SELECT *, (sum(moved::INT) OVER (
        PARTITION BY customer_unique_id ORDER BY purchased_at, order_id))::INT AS stay_no
    FROM moves
)
SELECT customer_unique_id, stay_no, region, min(purchased_at) AS valid_from,
       lead(min(purchased_at)) OVER (PARTITION BY customer_unique_id ORDER BY stay_no) AS valid_to,
       count(*) AS order_count, sum(paid)::DOUBLE AS total_sales
FROM numbered
GROUP BY customer_unique_id, stay_no, region
