WITH RECURSIVE members AS {{basket_members}},
totals AS (
    SELECT count(DISTINCT order_id) AS n, greatest(3, (n + 999) // 1000) AS needed FROM members
), held(order_id, products, last_product, set_size) AS (
    SELECT order_id, product_id, product_id, 1 FROM members
    UNION ALL
    SELECT order_id, products || ',' || product_id, product_id, set_size + 1
    FROM held JOIN members USING (order_id)
    WHERE product_id > last_product
    QUALIFY count(*) OVER (PARTITION BY products, product_id) >= (SELECT needed FROM totals)
)
SELECT products, set_size, count(*) AS order_count, count(*) / (SELECT n FROM totals) AS support
FROM held
WHERE set_size >= 2
GROUP BY products, set_size
