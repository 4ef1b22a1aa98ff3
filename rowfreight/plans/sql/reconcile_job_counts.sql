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
), t AS (
  SELECT run_id, sum(success) AS loaded, sum(failed) AS failed, sum(total - success - failed) AS unaccounted,
         sum(total) AS sent, count(*) FILTER (WHERE total - success - failed < 0) AS negative
  FROM c GROUP BY run_id
)
SELECT j.run_id, j.job_id, CAST(j.source_records AS BIGINT) AS source_records,
  CAST(j.source_records - j.accepted_records AS BIGINT) AS rejected,
  CAST(coalesce(t.loaded, 0) AS BIGINT) AS loaded, CAST(coalesce(t.failed, 0) AS BIGINT) AS failed,
  CAST(coalesce(t.unaccounted, 0) AS BIGINT) AS unaccounted,
  CAST(j.accepted_records - coalesce(t.sent, 0) AS BIGINT) AS not_sent,
  j.source_records = coalesce(t.loaded, 0) + (j.source_records - j.accepted_records) + coalesce(t.failed, 0)
    + coalesce(t.unaccounted, 0) + (j.accepted_records - coalesce(t.sent, 0)) AND coalesce(t.negative, 0) = 0 AS balanced
FROM job_runs j LEFT JOIN t ON j.run_id = t.run_id
