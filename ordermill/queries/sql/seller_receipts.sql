SELECT seller_id, sales_month, count(*) AS item_count, sum(allocated_cents) / 100 AS received
FROM {{payment_allocation}} LEFT JOIN {{first_orders}} USING (order_id)
GROUP BY ALL
