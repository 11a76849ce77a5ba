WITH spans AS (
    SELECT region, unnest(['approval', 'handling', 'transit']) AS stage,
           unnest([
               date_diff('microsecond', order_purchase_timestamp, order_approved_at),
               date_diff('microsecond', order_approved_at, order_delivered_carrier_date),
               date_diff('microsecond', order_delivered_carrier_date, order_delivered_customer_date)
           ]) / 3600e6 AS span
    FROM {{first_orders}} JOIN {{first_customers}} USING (customer_id)
)
SELECT region, stage, count(*) AS order_count, count(*) FILTER (span < 0) AS reversed_count,
       avg(span) FILTER (span >= 0) AS avg_hours, median(span) FILTER (span >= 0) AS median_hours
FROM spans
WHERE region IS NOT NULL AND span IS NOT NULL
GROUP BY ALL
