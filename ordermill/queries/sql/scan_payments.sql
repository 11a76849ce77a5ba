SELECT file_name, txt['order_id'] AS order_id, whole['payment_sequential'] AS payment_sequential,
       txt['payment_type'] AS payment_type, whole['payment_installments'] AS payment_installments,
       money['payment_value'] AS payment_value
FROM {{csv_values}}
WHERE source_name = 'order_payments'
