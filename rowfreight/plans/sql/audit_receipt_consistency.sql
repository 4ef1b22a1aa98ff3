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
), a AS (
  SELECT run_id, batch_number, arg_max(success_count, (timestamp, success_count, failure_count)) AS audit_success,
         arg_max(failure_count, (timestamp, success_count, failure_count)) AS audit_failed
  FROM (SELECT DISTINCT * FROM audit_events) WHERE type = 'batch_complete' GROUP BY run_id, batch_number
)
SELECT coalesce(a.run_id, c.run_id) AS run_id, coalesce(a.batch_number, c.batch_number) AS batch_number,
  CASE WHEN c.run_id IS NULL THEN 'missing_in_receipts' WHEN a.run_id IS NULL THEN 'missing_in_audit'
       WHEN a.audit_success IS NOT DISTINCT FROM c.success AND a.audit_failed IS NOT DISTINCT FROM c.failed THEN 'match'
       ELSE 'count_mismatch' END AS state,
  CAST(a.audit_success AS BIGINT) AS audit_success, CAST(c.success AS BIGINT) AS receipt_success
FROM a FULL OUTER JOIN c ON a.run_id = c.run_id AND a.batch_number = c.batch_number
