-- The 2025 report of declined payments judged legitimate, in report order.
SELECT o.order_id, o.state, p.payment_method,
       CAST(o.unit_price AS DOUBLE) * CAST(o.quantity AS DOUBLE) AS total_amount, o.created_at
FROM sales_orders o JOIN payments p ON o.order_id = p.order_id
WHERE o.created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND o.created_at <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
  AND p.approved = false AND p.fraud_check.is_fraud = false
ORDER BY state NULLS FIRST, payment_method NULLS FIRST, created_at NULLS FIRST,
         order_id NULLS FIRST, total_amount NULLS FIRST
