WITH texts AS (
    SELECT source_name, file_name, line_no, header,
           [if(field IN ('', 'NA', 'N/A', 'NULL', 'NaN'), NULL, field)
            FOR field IN list_resize(fields, len(header))] AS texts
    FROM {{split_lines}}
    WHERE kind IN ('short', 'complete')
)
SELECT source_name, file_name, line_no,
       map(header, texts) AS txt,
       map(header, [TRY_CAST(regexp_extract(t, '^[+-]?\d+(\.0*)?$') AS INT) FOR t IN texts]) AS whole,
       map(header, [TRY_CAST(regexp_extract(t, '^[+-]?\d*\.?\d*$') AS DECIMAL(18, 2))::DOUBLE
                    FOR t IN texts]) AS money
FROM texts
