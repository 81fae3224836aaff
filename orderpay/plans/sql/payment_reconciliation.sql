-- Per order id of either table, the order's total against its approved payments.
WITH ordered AS (
  SELECT order_id, CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) AS total FROM sales_orders
), paid AS (
  SELECT DISTINCT * FROM payments
), ids AS (
  SELECT order_id FROM sales_orders WHERE order_id IS NOT NULL
  UNION
  SELECT order_id FROM payments WHERE order_id IS NOT NULL
), totals AS (
  SELECT order_id, CASE WHEN bool_and(total IS NOT NULL) AND count(DISTINCT total) = 1 THEN min(total) END AS total
  FROM ordered GROUP BY order_id
), amounts AS (
  SELECT order_id, CASE WHEN bool_and(amount IS NOT NULL) THEN sum(CAST(amount AS DOUBLE)) END AS amount
  FROM paid WHERE approved GROUP BY order_id
), compared AS (
  SELECT i.order_id, t.total AS order_total, t.order_id IS NOT NULL AS known,
         CASE WHEN a.order_id IS NULL THEN 0.0::DOUBLE ELSE a.amount END AS approved_amount
  FROM ids i LEFT JOIN totals t ON t.order_id = i.order_id LEFT JOIN amounts a ON a.order_id = i.order_id
)
SELECT order_id, order_total, approved_amount,
       CASE WHEN NOT known THEN 'no_order'
            WHEN order_total IS NULL OR approved_amount IS NULL THEN 'unclear'
            WHEN abs(order_total - approved_amount) <= 0.01::DOUBLE THEN 'settled'
            WHEN approved_amount < order_total THEN 'underpaid'
            ELSE 'overpaid' END AS status
FROM compared
