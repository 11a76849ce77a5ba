WITH new_orders AS {{updated_orders}}, new_payments AS {{updated_payments}}
FROM (WITH src_orders AS (FROM new_orders), src_payments AS (FROM new_payments)
      FROM {{sales_summary}})
