-- Per delivery day (the dt=YYYY-MM-DD folder of the file's path): order files,
-- rejected files, data lines and malformed lines.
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
), status AS (
  SELECT file_name, count(*) AS data_lines, count(*) FILTER (WHERE malformed) AS malformed_lines
  FROM parsed GROUP BY file_name
), per_file AS (
  SELECT files.file_name,
         coalesce(status.malformed_lines, 0) = 0 AS accepted,
         coalesce(status.data_lines, 0) AS data_lines,
         coalesce(status.malformed_lines, 0) AS malformed_lines
  FROM (SELECT DISTINCT file_name FROM order_files) AS files
  LEFT JOIN status ON files.file_name = status.file_name
)
SELECT CAST(NULLIF(regexp_extract(file_name, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS delivery_day,
       CAST(count(*) AS BIGINT) AS files,
       CAST(count(*) FILTER (WHERE NOT accepted) AS BIGINT) AS rejected_files,
       CAST(sum(data_lines) AS BIGINT) AS data_lines,
       CAST(sum(malformed_lines) AS BIGINT) AS malformed_lines
FROM per_file
GROUP BY 1
ORDER BY 1 NULLS FIRST
