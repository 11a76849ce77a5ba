SELECT * FROM {{sales_records}}
