SELECT order_id, (price_total + freight_total)::DOUBLE AS amount_due, paid::DOUBLE AS amount_paid,
       (paid - price_total - freight_total)::DOUBLE AS difference,
       CASE WHEN item_count = 0 THEN 'no_items' WHEN payment_count = 0 THEN 'no_payments'
            WHEN difference = 0 THEN 'balanced' WHEN difference < 0 THEN 'underpaid'
            ELSE 'overpaid' END AS verdict
FROM {{exact_ledger}}
