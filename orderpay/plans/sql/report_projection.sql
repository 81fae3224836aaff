-- The five report columns over the unfiltered join.
SELECT o.order_id, o.state, p.payment_method,
       CAST(o.unit_price AS DOUBLE) * CAST(o.quantity AS DOUBLE) AS total_amount, o.created_at
FROM sales_orders o JOIN payments p ON o.order_id = p.order_id
