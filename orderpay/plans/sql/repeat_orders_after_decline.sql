-- Per month and outcome, the orders followed by another of the same customer within 90 days.
WITH known AS (
  SELECT order_id, min(customer_id) AS customer_id, min(created_at) AS moment
  FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id
  HAVING min(customer_id) IS NOT NULL AND min(created_at) IS NOT NULL
), judged AS (
  SELECT k.*, CASE
    WHEN order_id NOT IN (SELECT order_id FROM payments
      WHERE order_id IS NOT NULL AND approved = false AND fraud_check.is_fraud = false) THEN 'not_declined'
    WHEN order_id IN (SELECT order_id FROM payments WHERE order_id IS NOT NULL AND approved) THEN 'recovered'
    ELSE 'lost' END AS outcome,
    EXISTS (SELECT 1 FROM known o WHERE o.customer_id = k.customer_id AND o.moment > k.moment
            AND epoch_us(o.moment) - epoch_us(k.moment) <= 90 * 86400000000) AS again
  FROM known k
)
SELECT CAST(date_trunc('month', moment AT TIME ZONE 'UTC') AS DATE) AS month, outcome,
       count(*) AS orders, count(*) FILTER (again) AS ordered_again,
       count(*) FILTER (again) / count(*) AS repeat_rate
FROM judged GROUP BY ALL
