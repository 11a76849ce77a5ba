WITH checked AS (
    SELECT line_no, t.order_id,
           t.order_id IS NULL AS missing_order_id,
           t.customer_id IS NULL AS missing_customer_id,
           t.order_id IS NOT NULL AND line_no > min(line_no) OVER (PARTITION BY t.order_id)
               AS repeated_order_id,
           t.order_purchase_timestamp IS NULL AS missing_purchase_time,
           list_count([s.order_purchase_timestamp, s.order_approved_at, s.order_delivered_carrier_date,
                       s.order_delivered_customer_date, s.order_estimated_delivery_date])
           > list_count([t.order_purchase_timestamp, t.order_approved_at, t.order_delivered_carrier_date,
                         t.order_delivered_customer_date, t.order_estimated_delivery_date])
               AS invalid_time,
           t.order_delivered_customer_date < t.order_purchase_timestamp AS delivered_before_purchase,
           t.order_status = 'delivered' AND t.order_delivered_customer_date IS NULL
               AS delivered_without_time
    FROM {{typed_orders}} t JOIN src_orders s USING (line_no)
)
SELECT line_no, rule, order_id
FROM checked UNPIVOT (broken FOR rule IN (COLUMNS(* EXCLUDE (line_no, order_id))))
WHERE broken
