-- Declined attempts that the fraud check judged legitimate, flattened; nulls drop.
SELECT order_id, payment_method, amount, approved, processed_at,
       fraud_check.is_fraud AS is_fraud, fraud_check.score AS fraud_score
FROM payments
WHERE approved = false AND fraud_check.is_fraud = false
