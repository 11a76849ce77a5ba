SELECT customer_unique_id,
       CASE WHEN o.total_orders IS NULL THEN 'added' WHEN n.total_orders IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       o.region AS old_region, n.region AS new_region,
       o.total_orders AS old_orders, n.total_orders AS new_orders,
       o.total_sales AS old_sales, n.total_sales AS new_sales
FROM {{sales_summary}} o FULL JOIN {{sales_summary_incremental}} n USING (customer_unique_id)
WHERE (o.customer_id, o.region, o.total_orders, o.total_sales, o.last_order_date)
    IS DISTINCT FROM (n.customer_id, n.region, n.total_orders, n.total_sales, n.last_order_date)
