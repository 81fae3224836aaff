-- Every order with its total: unit price widened to double, times quantity.
SELECT order_id, product, unit_price, quantity, created_at, state, customer_id,
       CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE) AS total_amount
FROM sales_orders
