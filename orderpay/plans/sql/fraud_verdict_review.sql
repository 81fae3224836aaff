-- Payments declined as fraud whose buyer had already settled other orders.
WITH buyer AS (
  SELECT order_id, min(customer_id) AS customer_id FROM sales_orders
  WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(customer_id) IS NOT NULL
), settled AS (
  SELECT b.order_id, b.customer_id, min(p.processed_at) AS settled_at
  FROM buyer b JOIN payments p USING (order_id)
  WHERE p.approved AND p.fraud_check.is_fraud = false AND p.processed_at IS NOT NULL
  GROUP BY ALL
), declined AS (
  SELECT row_number() OVER () AS n, p.*, b.customer_id FROM payments p JOIN buyer b USING (order_id)
  WHERE p.approved = false AND p.fraud_check.is_fraud AND p.processed_at IS NOT NULL
), earlier AS (
  SELECT d.n, s.order_id, s.settled_at, count(*) OVER (PARTITION BY d.n) AS earlier_orders
  FROM declined d JOIN settled s
    ON s.customer_id = d.customer_id AND s.order_id <> d.order_id AND s.settled_at < d.processed_at
  QUALIFY row_number() OVER (PARTITION BY d.n ORDER BY s.settled_at DESC, s.order_id) = 1
)
SELECT d.order_id, d.customer_id, d.payment_method, d.amount, d.processed_at, e.earlier_orders,
       e.order_id AS last_order_id, e.settled_at AS last_settled_at
FROM declined d JOIN earlier e USING (n)
