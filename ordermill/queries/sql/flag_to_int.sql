SELECT line_no, order_id,
       is_delivered, is_late, is_pending
FROM {{measured_orders}}
