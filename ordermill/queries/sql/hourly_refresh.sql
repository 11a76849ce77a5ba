WITH new_orders AS {{updated_orders}}, new_payments AS {{updated_payments}}
SELECT 1 AS run_no, * FROM {{table_totals}}
UNION ALL
SELECT 2, *
FROM (WITH src_orders AS (FROM new_orders), src_payments AS (FROM new_payments) FROM {{table_totals}})
