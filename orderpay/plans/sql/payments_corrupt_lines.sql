-- The non-empty payment lines that are not one complete JSON object.
WITH data AS (
  SELECT file_name, line_number, line,
         CASE WHEN json_valid(line) THEN line ELSE '{}' END AS j,
         json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line ELSE '{}' END) = 'OBJECT'
           AS readable
  FROM payment_files
  WHERE line <> ''
), records AS (
  SELECT file_name, line_number, line, readable,
         CASE WHEN NOT readable THEN NULL
              WHEN json_type(j, '$.order_id') = 'VARCHAR' THEN json_extract_string(j, '$.order_id')
              WHEN json_type(j, '$.order_id') IN ('BIGINT', 'UBIGINT')
                THEN CAST(json_extract(j, '$.order_id') AS VARCHAR) END AS order_id,
         CASE WHEN readable AND json_type(j, '$.payment_method') = 'VARCHAR'
              THEN json_extract_string(j, '$.payment_method') END AS payment_method,
         CASE WHEN readable AND json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
              THEN CAST(CAST(json_extract(j, '$.amount') AS VARCHAR) AS FLOAT) END AS amount,
         CASE WHEN readable AND json_type(j, '$.approved') = 'BOOLEAN'
              THEN CAST(json_extract(j, '$.approved') AS BOOLEAN) END AS approved,
         CASE WHEN readable AND json_type(j, '$.processed_at') = 'VARCHAR'
               AND regexp_full_match(json_extract_string(j, '$.processed_at'),
                     '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(
                     CASE WHEN regexp_matches(json_extract_string(j, '$.processed_at'), '(Z|[+-][0-9]{2}:[0-9]{2})$')
                          THEN replace(replace(json_extract_string(j, '$.processed_at'), 'T', ' '), 'Z', '+00:00')
                          ELSE replace(json_extract_string(j, '$.processed_at'), 'T', ' ') || '+00:00' END
                     AS TIMESTAMPTZ) END AS processed_at,
         CASE WHEN readable AND json_type(j, '$.fraud_check') = 'OBJECT'
              THEN struct_pack(
                     is_fraud := CASE WHEN json_type(j, '$.fraud_check.is_fraud') = 'BOOLEAN'
                                      THEN CAST(json_extract(j, '$.fraud_check.is_fraud') AS BOOLEAN) END,
                     score := CASE WHEN json_type(j, '$.fraud_check.score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
                                   THEN CAST(CAST(json_extract(j, '$.fraud_check.score') AS VARCHAR) AS FLOAT) END)
              END AS fraud_check
  FROM data
)
SELECT file_name, line_number, line FROM records WHERE NOT readable
