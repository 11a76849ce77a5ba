SELECT * EXCLUDE (customer_unique_id) FROM {{formatted_sales}} WHERE row_no <= 20 ORDER BY row_no
