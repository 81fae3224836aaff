-- Per UTC month and payment method, the share of legitimate attempts that was
-- declined, and its change from the calendar month before.
WITH monthly AS (
  SELECT CAST(date_trunc('month', processed_at AT TIME ZONE 'UTC') AS DATE) AS month, payment_method,
         count(*) AS legitimate_attempts, count(*) FILTER (NOT approved) AS declined
  FROM payments
  WHERE fraud_check.is_fraud = false AND approved IS NOT NULL AND processed_at IS NOT NULL
  GROUP BY ALL
)
SELECT m.month, m.payment_method, m.legitimate_attempts, m.declined,
       m.declined / m.legitimate_attempts AS decline_rate,
       m.declined / m.legitimate_attempts - b.declined / b.legitimate_attempts AS rate_change
FROM monthly m
LEFT JOIN monthly b ON b.month = m.month - INTERVAL 1 MONTH
                   AND b.payment_method IS NOT DISTINCT FROM m.payment_method
