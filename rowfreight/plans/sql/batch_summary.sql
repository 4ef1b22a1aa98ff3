WITH d AS (
  SELECT * FROM (SELECT DISTINCT ON (receipt_id) * FROM delivery_receipts)
  QUALIFY row_number() OVER (PARTITION BY run_id, batch_number ORDER BY attempt DESC, receipt_id) = 1
), f AS (
  SELECT *, len(record_indexes) AS total, coalesce(http_status BETWEEN 200 AND 299, false) AS ok2,
    CASE WHEN coalesce(json_valid(reply_body), false) AND json_type(reply_body, '$.results') = 'ARRAY' THEN 'results'
         WHEN coalesce(json_valid(reply_body), false) AND json_type(reply_body, '$.errors') = 'ARRAY' THEN 'errors'
         ELSE 'other' END AS fmt
  FROM d
), c AS (
  SELECT *,
    CASE WHEN NOT ok2 THEN 0
         WHEN fmt = 'results' THEN len(list_filter(json_extract(reply_body, '$.results[*]'),
              lambda x: json_type(x, '$.status') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(x, '$.status') = 'success'))
         WHEN fmt = 'errors' THEN CASE WHEN json_type(reply_body, '$.created') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(reply_body, '$.created') AS HUGEINT) >= 0
              THEN CAST(json_extract(reply_body, '$.created') AS BIGINT) ELSE 0 END
         ELSE total END AS success,
    CASE WHEN NOT ok2 THEN total
         WHEN fmt = 'results' THEN len(list_filter(json_extract(reply_body, '$.results[*]'),
              lambda x: NOT (json_type(x, '$.status') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(x, '$.status') = 'success')))
         WHEN fmt = 'errors' THEN len(json_extract(reply_body, '$.errors[*]'))
         ELSE 0 END AS failed
  FROM f
)
SELECT run_id, job_id, batch_number, CAST(total AS INTEGER) AS total, CAST(success AS BIGINT) AS success,
       CAST(failed AS BIGINT) AS failed, failed = 0 AND success = total AS complete,
       CASE WHEN total = 0 THEN 100.0 ELSE success * 100.0 / total END AS success_rate
FROM c
