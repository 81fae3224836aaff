-- Per day, orders waiting for payment at its end, their value, and the most at any moment.
WITH placed AS (
  SELECT order_id, min(created_at) AS placed,
         round(max(coalesce(CAST(unit_price AS DOUBLE) * CAST(quantity AS DOUBLE), 0)) * 1073741824)::HUGEINT AS value
  FROM sales_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING min(created_at) IS NOT NULL
), paid AS (
  SELECT order_id, min(processed_at) AS paid FROM payments WHERE approved GROUP BY order_id
), waits AS (
  SELECT placed, paid, value FROM placed LEFT JOIN paid USING (order_id) WHERE paid IS NULL OR paid > placed
), changes AS (
  SELECT placed AS moment, 1 AS n, value FROM waits
  UNION ALL SELECT paid, -1, -value FROM waits WHERE paid IS NOT NULL
), states AS (
  SELECT moment, sum(sum(n)) OVER (ORDER BY moment) AS n, sum(sum(value)) OVER (ORDER BY moment) AS value
  FROM changes GROUP BY moment
), days AS (
  SELECT CAST(unnest(generate_series(CAST(min(placed) AS DATE), CAST(max(placed) AS DATE), INTERVAL 1 DAY)) AS DATE) AS day
  FROM placed
), starts AS (  -- the state in the first microsecond of each day
  SELECT d.day, coalesce(s.n, 0) AS n FROM (SELECT day, CAST(day AS TIMESTAMPTZ) AS moment FROM days) d
  ASOF LEFT JOIN states s ON d.moment >= s.moment
), ends AS (
  SELECT d.day, coalesce(s.n, 0) AS n, coalesce(s.value, 0) AS value
  FROM (SELECT day, CAST(day AS TIMESTAMPTZ) + INTERVAL 1 DAY AS moment FROM days) d
  ASOF LEFT JOIN states s ON d.moment > s.moment
)
SELECT e.day, CAST(e.n AS BIGINT) AS waiting, CAST(e.value AS DOUBLE) / 1073741824 AS waiting_value,
       CAST(greatest(b.n, (SELECT max(n) FROM states WHERE CAST(moment AS DATE) = e.day)) AS BIGINT) AS peak_waiting
FROM ends e JOIN starts b USING (day)
