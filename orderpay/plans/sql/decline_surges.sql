-- Per payment method, the period with the most declined legitimate attempts beyond the usual.
WITH attempts AS (
  SELECT payment_method, processed_at, approved FROM payments
  WHERE fraud_check.is_fraud = false AND approved IS NOT NULL AND processed_at IS NOT NULL
), usual AS (
  SELECT payment_method, count(*)::HUGEINT AS n_all, count(*) FILTER (NOT approved)::HUGEINT AS d_all
  FROM attempts GROUP BY payment_method
), moments AS (
  SELECT payment_method, processed_at, count(*) AS n, count(*) FILTER (NOT approved) AS d
  FROM attempts GROUP BY ALL
), sums AS (
  SELECT *, sum(n) OVER w AS n_end, sum(d) OVER w AS d_end
  FROM moments WINDOW w AS (PARTITION BY payment_method ORDER BY processed_at)
), scores AS (
  SELECT s.payment_method, processed_at, n, d, n_end, d_end, n_all, d_all,
         n_all * d_end - d_all * n_end AS score_end,
         n_all * (d_end - d) - d_all * (n_end - n) AS score_start
  FROM sums s JOIN usual u ON s.payment_method IS NOT DISTINCT FROM u.payment_method
), lows AS (
  SELECT *, min({'score': score_start, 'at': processed_at, 'n': n_end - n, 'd': d_end - d}) OVER (
    PARTITION BY payment_method ORDER BY processed_at) AS low
  FROM scores
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY payment_method
    ORDER BY score_end - low.score DESC, low.at, processed_at) AS place
  FROM lows
)
SELECT payment_method, low.at AS started_at, processed_at AS ended_at,
       CAST(n_end - low.n AS BIGINT) AS attempts, CAST(d_end - low.d AS BIGINT) AS declined,
       CAST(d_all AS DOUBLE) / CAST(n_all AS DOUBLE) AS usual_rate,
       CAST(score_end - low.score AS DOUBLE) / CAST(n_all AS DOUBLE) AS excess
FROM ranked WHERE place = 1 AND score_end > low.score
