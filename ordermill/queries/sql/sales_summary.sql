SELECT * REPLACE (total_sales::DOUBLE AS total_sales) FROM {{exact_sales_summary}}
