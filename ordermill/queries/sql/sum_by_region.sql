SELECT * FROM {{revenue_by_region}}
