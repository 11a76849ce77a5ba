WITH entries AS (
    SELECT order_id, order_status, false AS is_deleted, NULL::TIMESTAMP AS changed_at,
           NULL::BIGINT AS change_no
    FROM {{first_orders}}
    UNION
    SELECT order_id, if(is_deleted, NULL, order_status), is_deleted IS TRUE, changed_at, change_no
    FROM order_updates WHERE order_id IS NOT NULL
), openings AS (
    SELECT * FROM entries
    QUALIFY (order_status, is_deleted) IS DISTINCT FROM lag((order_status, is_deleted))
        OVER (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_no)
)
SELECT order_id, (row_number() OVER in_time)::INT AS period_no, order_status, is_deleted,
       changed_at AS valid_from, lead(changed_at) OVER in_time AS valid_to
FROM openings
WINDOW in_time AS (PARTITION BY order_id ORDER BY changed_at NULLS FIRST, change_no)
