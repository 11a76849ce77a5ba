WITH RECURSIVE observed AS (
    SELECT *, avg(delivery_days) OVER () AS mean_days
    FROM (
        SELECT DISTINCT order_id, seller_id, region, delivery_days
        FROM {{exact_ledger}} JOIN {{first_items}} USING (order_id)
        WHERE seller_id IS NOT NULL AND region IS NOT NULL AND delivery_days IS NOT NULL
    )
), fitted AS (
    SELECT *, 0::DOUBLE AS seller_effect, 0::DOUBLE AS region_effect, 0 AS sweep FROM observed
    UNION ALL
    SELECT * REPLACE (
        avg(delivery_days - mean_days - seller_effect) OVER (PARTITION BY region) AS region_effect,
        sweep + 1 AS sweep)
    FROM (
        SELECT * REPLACE (avg(delivery_days - mean_days - region_effect)
                          OVER (PARTITION BY seller_id) AS seller_effect)
        FROM fitted WHERE sweep < 10
    )
)
SELECT 'seller' AS factor, seller_id AS member, count(*) AS observation_count,
       max(mean_days + seller_effect) AS adjusted_days
FROM fitted WHERE sweep = 10 GROUP BY ALL
UNION ALL
SELECT 'region', region, count(*), max(mean_days + region_effect)
FROM fitted WHERE sweep = 10 GROUP BY ALL
