-- Payments whose order id equals no order's id, with the order they most likely mean.
WITH plain AS (
  SELECT translate(trim(order_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id,
         min(order_id) AS order_id
  FROM sales_orders WHERE order_id IS NOT NULL GROUP BY ALL
), unmatched AS (
  SELECT *, translate(trim(order_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain_id
  FROM payments p
  WHERE NOT EXISTS (SELECT 1 FROM sales_orders o WHERE o.order_id = p.order_id)
)
SELECT u.order_id, u.payment_method, u.amount, u.approved, u.processed_at,
       CASE WHEN coalesce(u.plain_id, '') = '' THEN 'missing_id'
            WHEN s.order_id IS NOT NULL THEN 'misspelled_id'
            ELSE 'no_order' END AS reason,
       CASE WHEN u.plain_id <> '' THEN s.order_id END AS suggested_order_id
FROM unmatched u LEFT JOIN plain s ON s.plain_id = u.plain_id
