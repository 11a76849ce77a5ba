WITH payments AS (
    SELECT sales_month, (coalesce(payment_value, 0) * 100)::BIGINT AS cents,
           greatest(payment_installments, 1) AS term
    FROM {{first_payments}} JOIN {{first_orders}} USING (order_id)
    WHERE sales_month IS NOT NULL
), installments AS (
    SELECT (sales_month + to_months(step::INT))::DATE AS cash_month, if(step = 0, cents, 0) AS sold,
           cents // term + if(step = 0, cents % term, 0) AS due
    FROM (SELECT *, unnest(range(term)) AS step FROM payments)
), calendar AS (
    SELECT unnest(generate_series(min(cash_month), max(cash_month), INTERVAL 1 MONTH))::DATE
           AS cash_month
    FROM installments
), months AS (
    SELECT cash_month, coalesce(sum(sold), 0)::BIGINT AS sold_cents, count(due) AS installment_count,
           coalesce(sum(due), 0)::BIGINT AS due_cents
    FROM calendar LEFT JOIN installments USING (cash_month)
    GROUP BY ALL
)
SELECT *, (sum(sold_cents - due_cents) OVER (ORDER BY cash_month))::BIGINT AS outstanding_cents
FROM months
