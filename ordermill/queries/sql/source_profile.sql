WITH cells AS (
    SELECT 'src_orders' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_orders)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'src_customers', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_customers)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'src_order_items', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_order_items)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
    UNION ALL
    SELECT 'src_payments', * FROM (SELECT COLUMNS(*)::VARCHAR FROM src_payments)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (line_no))))
), counted AS (
    SELECT table_name, column_name, cell, count(*) AS n FROM cells GROUP BY ALL
)
SELECT table_name, column_name,
       coalesce(sum(n), 0)::BIGINT AS row_count,
       coalesce(sum(n) FILTER (cell IS NULL), 0)::BIGINT AS null_count,
       count(cell) AS distinct_count,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_value_rows,
       (max(length(cell)) FILTER (data_type = 'VARCHAR'))::INT AS max_length
FROM information_schema.columns LEFT JOIN counted USING (table_name, column_name)
WHERE table_name IN ('src_orders', 'src_customers', 'src_order_items', 'src_payments')
  AND column_name <> 'line_no'
GROUP BY ALL
