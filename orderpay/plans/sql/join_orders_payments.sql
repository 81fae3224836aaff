-- Every order row with every payment row of exactly the same order id, flattened.
SELECT o.order_id, o.product, o.unit_price, o.quantity, o.created_at, o.state, o.customer_id,
       p.payment_method, p.amount, p.approved, p.processed_at,
       p.fraud_check.is_fraud AS is_fraud, p.fraud_check.score AS fraud_score
FROM sales_orders o JOIN payments p ON o.order_id = p.order_id
