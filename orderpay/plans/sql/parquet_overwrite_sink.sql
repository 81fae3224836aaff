-- What remains after writing the 2024 orders and overwriting with the 2025 orders.
SELECT order_id, product, unit_price, quantity, created_at, state, customer_id
FROM sales_orders
WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
  AND created_at <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
