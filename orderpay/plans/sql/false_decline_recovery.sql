-- Orders of 2025 with a declined but legitimate attempt: paid after all or not.
WITH hit AS (
  SELECT order_id, max(CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE)) AS total_amount
  FROM sales_orders
  WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND created_at <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND order_id IN (SELECT order_id FROM payments WHERE approved = false AND fraud_check.is_fraud = false)
  GROUP BY order_id
)
SELECT h.order_id,
       count(*) FILTER (p.approved = false AND p.fraud_check.is_fraud = false) AS declined_attempts,
       min(p.processed_at) FILTER (p.approved = false AND p.fraud_check.is_fraud = false) AS first_declined_at,
       count(*) FILTER (p.approved) > 0 AS paid,
       min(p.processed_at) FILTER (p.approved) AS first_approved_at,
       any_value(h.total_amount) AS total_amount
FROM hit h JOIN payments p ON p.order_id = h.order_id
GROUP BY h.order_id
