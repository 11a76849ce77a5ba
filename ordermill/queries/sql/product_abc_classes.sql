WITH products AS (
    SELECT product_id, count(*) AS units, coalesce(sum(price), 0) AS own
    FROM {{first_items}}
    WHERE product_id IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER best AS revenue_rank, sum(own) OVER best AS so_far,
           sum(own) OVER () AS overall
    FROM products
    WINDOW best AS (ORDER BY own DESC, product_id)
)
SELECT product_id, revenue_rank, units, own::DOUBLE AS revenue,
       100 * so_far / nullif(overall, 0) AS cumulative_percent,
       CASE WHEN so_far - own < 0.8 * overall THEN 'A' WHEN so_far - own < 0.95 * overall THEN 'B'
            ELSE 'C' END AS abc_class
FROM ranked
