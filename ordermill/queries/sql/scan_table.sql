SELECT * FROM {{sales_summary}}
