SELECT file_name, txt['customer_id'] AS customer_id,
       txt['customer_unique_id'] AS customer_unique_id,
       txt['customer_zip_code_prefix'] AS customer_zip_code_prefix,
       txt['customer_city'] AS customer_city, txt['customer_state'] AS customer_state
FROM {{csv_values}}
WHERE source_name = 'customers'
