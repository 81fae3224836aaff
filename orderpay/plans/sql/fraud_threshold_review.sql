-- For each fraud score threshold, the payments it stops and lets pass, by verdict.
WITH judged AS (
  SELECT fraud_check.is_fraud AS fraud, CAST(fraud_check.score AS DOUBLE) AS score,
         round(CAST(amount AS DOUBLE) * 1073741824)::HUGEINT AS units
  FROM payments WHERE fraud_check.is_fraud IS NOT NULL AND fraud_check.score IS NOT NULL
    AND NOT isnan(fraud_check.score)
), steps AS (SELECT CAST(range / 100.0 AS DECIMAL(3,2)) AS threshold FROM range(101))
SELECT threshold,
       count(*) FILTER (fraud AND score >= CAST(threshold AS DOUBLE)) AS fraud_stopped,
       count(*) FILTER (fraud AND score < CAST(threshold AS DOUBLE)) AS fraud_passed,
       count(*) FILTER (NOT fraud AND score >= CAST(threshold AS DOUBLE)) AS legitimate_stopped,
       count(*) FILTER (NOT fraud AND score < CAST(threshold AS DOUBLE)) AS legitimate_passed,
       CAST(coalesce(sum(units) FILTER (fraud AND score >= CAST(threshold AS DOUBLE)), 0) AS DOUBLE)
         / 1073741824 AS fraud_amount_stopped,
       CAST(coalesce(sum(units) FILTER (NOT fraud AND score >= CAST(threshold AS DOUBLE)), 0) AS DOUBLE)
         / 1073741824 AS legitimate_amount_stopped
FROM steps LEFT JOIN judged ON true GROUP BY threshold
