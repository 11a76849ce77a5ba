SELECT order_id, customer_unique_id, region, order_status, estimated_at,
       date_diff('microsecond', estimated_at, TIMESTAMP '2025-01-01') // 86400000000 AS days_overdue,
       paid::DOUBLE AS paid
FROM {{exact_ledger}}
WHERE is_pending = 1 AND estimated_at < TIMESTAMP '2025-01-01'
