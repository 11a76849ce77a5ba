WITH days AS (
    SELECT changed_at::DATE AS change_day FROM order_updates
    UNION SELECT changed_at::DATE FROM payment_updates
    UNION SELECT '-infinity'::DATE
), orders AS (
    SELECT change_day, order_id, is_deleted,
           date_trunc('month', {{time order_purchase_timestamp}})::DATE AS sales_month
    FROM days JOIN (FROM src_orders UNION ALL BY NAME FROM order_updates)
        ON coalesce(changed_at::DATE, '-infinity') <= change_day
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY change_day, order_id
                               ORDER BY changed_at DESC NULLS LAST, change_no DESC, line_no) = 1
), payments AS (
    SELECT change_day, order_id, if(is_deleted, NULL, payment_value) AS paid
    FROM days JOIN (FROM src_payments UNION ALL BY NAME FROM payment_updates)
        ON coalesce(changed_at::DATE, '-infinity') <= change_day
    QUALIFY row_number() OVER (PARTITION BY change_day, order_id, payment_sequential
                               ORDER BY changed_at DESC NULLS LAST, change_no DESC, line_no) = 1
), figures AS (
    SELECT change_day, sales_month, count(DISTINCT order_id) AS order_count,
           coalesce(sum(paid), 0) AS sales
    FROM (FROM days, (SELECT DISTINCT sales_month FROM orders WHERE sales_month IS NOT NULL))
    LEFT JOIN (FROM orders WHERE is_deleted IS NOT TRUE) USING (change_day, sales_month)
    LEFT JOIN payments USING (change_day, order_id)
    GROUP BY ALL
)
SELECT change_day, sales_month, order_count, sales::DOUBLE AS total_sales,
       order_count - lag(order_count) OVER daily AS order_change,
       (sales - lag(sales) OVER daily)::DOUBLE AS sales_change
FROM figures
WINDOW daily AS (PARTITION BY sales_month ORDER BY change_day)
QUALIFY order_change <> 0 OR sales_change <> 0
