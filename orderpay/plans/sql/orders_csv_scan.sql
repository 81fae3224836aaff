-- Typed orders from every data line of the delivered order files that have no
-- malformed data line.  Fields split on ';' outside double quotes; quoted fields
-- lose their quotes; an empty field is null; the header and empty lines are skipped.
WITH data AS (
  SELECT file_name, line_number, line,
         regexp_full_match(line, '("(?:[^"]|"")*"|[^;"][^;]*|)(;("(?:[^"]|"")*"|[^;"][^;]*|)){6}') AS seven_fields,
         regexp_extract_all(';' || line, ';("(?:[^"]|"")*"|[^;"][^;]*|)', 1) AS raw
  FROM order_files
  WHERE line_number > 1 AND line <> ''
), fields AS (
  SELECT file_name, line_number, line, seven_fields,
         list_transform(raw, lambda f: CASE WHEN f = '' THEN NULL
                                       WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"')
                                       ELSE f END) AS f
  FROM data
), typed AS (
  SELECT file_name, line_number, line, seven_fields, f,
         f[1] AS order_id,
         f[2] AS product,
         CASE WHEN regexp_full_match(f[3], '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
              THEN TRY_CAST(f[3] AS FLOAT) END AS unit_price,
         CASE WHEN regexp_full_match(f[4], '[+-]?[0-9]+') THEN TRY_CAST(f[4] AS BIGINT) END AS quantity,
         CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?')
              THEN TRY_CAST(f[5] || '+00:00' AS TIMESTAMPTZ) END AS created_at,
         f[6] AS state,
         CASE WHEN regexp_full_match(f[7], '[+-]?[0-9]+') THEN TRY_CAST(f[7] AS BIGINT) END AS customer_id
  FROM fields
), parsed AS (
  SELECT *,
         NOT seven_fields
         OR (f[3] IS NOT NULL AND unit_price IS NULL)
         OR (f[4] IS NOT NULL AND quantity IS NULL)
         OR (f[5] IS NOT NULL AND created_at IS NULL)
         OR (f[7] IS NOT NULL AND customer_id IS NULL) AS malformed
  FROM typed
), rejected AS (
  SELECT DISTINCT file_name FROM parsed WHERE malformed
)
SELECT order_id, product, unit_price, quantity, created_at, state, customer_id
FROM parsed
WHERE file_name NOT IN (SELECT file_name FROM rejected)
