-- What buyers try next after a false decline, and how often it is approved.
WITH attempts AS (
  SELECT DISTINCT * FROM payments WHERE order_id IS NOT NULL AND processed_at IS NOT NULL
), steps AS (
  SELECT payment_method, approved = false AND fraud_check.is_fraud = false AS hit,
         lead(true) OVER w AS retried, lead(payment_method) OVER w AS next_method,
         lead(approved) OVER w AS next_approved
  FROM attempts
  WINDOW w AS (PARTITION BY order_id ORDER BY processed_at, payment_method NULLS FIRST,
               approved NULLS FIRST, fraud_check.is_fraud NULLS FIRST)
)
SELECT payment_method AS declined_method, coalesce(retried, false) AS retried, next_method,
       count(*) AS declines, count(*) FILTER (next_approved) AS approved_next
FROM steps WHERE hit GROUP BY 1, 2, 3
