"""Entry points for all tables, reports, audits and models, taking a session and a data folder.

The folder contains the exports as Parquet tables or CSV files. Queries on `raw_orders`,
`sales_summary`, `delivery_performance` or `order_ledger` also accept a warehouse that stores them.
Queries that write data take an `output` folder, which defaults to a temporary one.
Monetary amounts are exact during computation and cast to double in the result.
"""
