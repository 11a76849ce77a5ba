WITH split AS (
    SELECT *,
           len(regexp_extract_all(line_text, '"')) % 2 = 1 AS unclosed,
           [if(field LIKE ',"%"', replace(field[3:-2], '""', '"'), field[2:])
            FOR field IN regexp_extract_all(',' || ltrim(line_text, chr(65279)),
                                            ',("([^"]|"")*"|[^,]*)')] AS fields
    FROM csv_lines
)
SELECT *,
       first(fields) OVER in_file AS header,
       CASE WHEN row_number() OVER in_file = 1 THEN 'header'
            WHEN line_text = '' THEN 'empty'
            WHEN unclosed OR len(fields) > len(header) THEN 'malformed'
            WHEN len(fields) < len(header) THEN 'short'
            ELSE 'complete' END AS kind
FROM split
WINDOW in_file AS (PARTITION BY source_name, file_name ORDER BY line_no)
