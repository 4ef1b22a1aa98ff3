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
  SELECT run_id,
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
), t AS (SELECT run_id, sum(success) AS success, sum(failed) AS failed FROM c GROUP BY run_id)
SELECT j.run_id, j.job_id,
       CAST(coalesce(t.success, 0) + coalesce(t.failed, 0) + j.source_records - j.accepted_records AS BIGINT) AS processed,
       CAST(coalesce(t.success, 0) AS BIGINT) AS success, CAST(coalesce(t.failed, 0) AS BIGINT) AS load_failed,
       CAST(j.source_records - j.accepted_records AS BIGINT) AS rejected,
       CASE WHEN coalesce(t.success, 0) + coalesce(t.failed, 0) + j.source_records - j.accepted_records = 0 THEN 0.0
            ELSE coalesce(t.success, 0) * 100.0 / (coalesce(t.success, 0) + coalesce(t.failed, 0) + j.source_records - j.accepted_records) END AS success_rate,
       CAST(j.source_records AS BIGINT) AS expected,
       CASE WHEN j.ended_at IS NOT NULL THEN CAST(floor(epoch_us(j.ended_at) / 1e6 - epoch_us(j.started_at) / 1e6) AS BIGINT) END AS elapsed_secs
FROM job_runs j LEFT JOIN t ON j.run_id = t.run_id
