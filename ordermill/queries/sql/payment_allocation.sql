WITH costs AS (
    SELECT i.*, (coalesce(paid, 0) * 100)::HUGEINT AS cents,
           (greatest(coalesce(price, 0) + coalesce(freight_value, 0), 0) * 100)::HUGEINT AS cost
    FROM {{first_items}} i
    LEFT JOIN (SELECT order_id, sum(payment_value) AS paid FROM {{first_payments}} GROUP BY ALL)
        USING (order_id)
), weights AS (
    SELECT *, if(max(cost) OVER (PARTITION BY order_id) = 0, 1, cost) AS weight FROM costs
), shares AS (
    SELECT *, sum(weight) OVER (PARTITION BY order_id) AS whole,
           (cents * weight % whole + whole) % whole AS remainder,
           (cents * weight - remainder) // whole AS share
    FROM weights
)
SELECT order_id, order_item_id, product_id, seller_id,
       (share + (row_number() OVER (PARTITION BY order_id ORDER BY remainder DESC, line_no)
                 <= cents - sum(share) OVER (PARTITION BY order_id))::INT)::BIGINT AS allocated_cents
FROM shares
