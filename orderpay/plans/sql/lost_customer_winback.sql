-- Customers who lost an order of 2025 to a false decline, and whether they have bought since.
WITH paid AS (SELECT DISTINCT order_id FROM payments WHERE approved),
hit AS (SELECT DISTINCT order_id FROM payments WHERE approved = false AND fraud_check.is_fraud = false),
lost AS (
  SELECT order_id, max(CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE)) AS total
  FROM sales_orders
  WHERE created_at >= TIMESTAMPTZ '2025-01-01 00:00:00+00'
    AND created_at <  TIMESTAMPTZ '2026-01-01 00:00:00+00'
    AND order_id IN (FROM hit) AND order_id NOT IN (SELECT order_id FROM paid WHERE order_id IS NOT NULL)
  GROUP BY order_id
), known AS (
  SELECT order_id, min(customer_id) AS customer_id, min(created_at) AS moment
  FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id
), per_customer AS (
  SELECT customer_id, count(l.order_id) AS lost_orders,
         CAST(sum(round(l.total * 1073741824)::HUGEINT) AS DOUBLE) / 1073741824 AS lost_value,
         max(moment) FILTER (l.order_id IS NOT NULL) AS last_lost_at,
         count(p.order_id) AS paid_orders, max(moment) FILTER (p.order_id IS NOT NULL) AS last_paid_at
  FROM known LEFT JOIN lost l USING (order_id) LEFT JOIN paid p USING (order_id)
  WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT *, coalesce(last_paid_at > last_lost_at, false) AS came_back FROM per_customer WHERE lost_orders > 0
