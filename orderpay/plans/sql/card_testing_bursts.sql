-- Runs of at least ten attempts on one order, each less than six hours after the one before.
WITH marked AS (
  SELECT order_id, processed_at, approved,
         coalesce(processed_at - lag(processed_at) OVER attempts >= INTERVAL 6 HOUR, true) AS starts
  FROM payments
  WHERE order_id IS NOT NULL AND processed_at IS NOT NULL
  WINDOW attempts AS (PARTITION BY order_id ORDER BY processed_at)
), numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY order_id ORDER BY processed_at) AS burst
  FROM marked
)
SELECT order_id, min(processed_at) AS started_at, max(processed_at) AS ended_at,
       count(*) AS attempts, count(*) FILTER (approved = false) AS declined
FROM numbered
GROUP BY order_id, burst
HAVING count(*) >= 10
