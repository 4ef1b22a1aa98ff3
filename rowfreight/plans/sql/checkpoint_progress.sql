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
), whole AS (
  SELECT run_id, job_id, batch_number, CAST(p - 1 AS INTEGER) AS position, record_indexes[p] AS record_index,
         'Batch failed: ' || coalesce(CAST(http_status AS VARCHAR), 'no reply') AS error, CAST(NULL AS VARCHAR) AS returned_id
  FROM (SELECT *, unnest(range(1, len(record_indexes) + 1)) AS p FROM d
        WHERE NOT coalesce(http_status BETWEEN 200 AND 299, false))
), res AS (
  SELECT run_id, job_id, batch_number, record_indexes, unnest(items) AS x, unnest(range(len(items))) AS pos
  FROM (SELECT *, json_extract(reply_body, '$.results[*]') AS items FROM d
        WHERE http_status BETWEEN 200 AND 299 AND coalesce(json_valid(reply_body), false)
          AND json_type(reply_body, '$.results') = 'ARRAY')
), per_record AS (
  SELECT run_id, job_id, batch_number, CAST(pos AS INTEGER) AS position, record_indexes[pos + 1] AS record_index,
         coalesce(CASE WHEN json_type(x, '$.error') = 'VARCHAR' THEN json_extract_string(x, '$.error') END, 'Unknown error') AS error,
         CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') END AS returned_id
  FROM res WHERE NOT (json_type(x, '$.status') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(x, '$.status') = 'success')
), errs AS (
  SELECT run_id, job_id, batch_number, record_indexes, unnest(json_extract(reply_body, '$.errors[*]')) AS x
  FROM d WHERE http_status BETWEEN 200 AND 299 AND coalesce(json_valid(reply_body), false)
    AND json_type(reply_body, '$.results') IS DISTINCT FROM 'ARRAY' AND json_type(reply_body, '$.errors') = 'ARRAY'
), listed AS (
  SELECT run_id, job_id, batch_number, CAST(i AS INTEGER) AS position, record_indexes[i + 1] AS record_index,
         coalesce(CASE WHEN json_type(x, '$.error') = 'VARCHAR' THEN json_extract_string(x, '$.error') END, 'Unknown error') AS error,
         CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') END AS returned_id
  FROM (SELECT *, CASE WHEN json_type(x, '$.index') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(x, '$.index') AS HUGEINT) >= 0
                       THEN CAST(json_extract(x, '$.index') AS BIGINT) ELSE 0 END AS i FROM errs)
), fl AS (SELECT * FROM whole UNION ALL SELECT * FROM per_record UNION ALL SELECT * FROM listed), ids AS (
  SELECT run_id, batch_number, count(*) AS n FROM fl WHERE returned_id IS NOT NULL GROUP BY run_id, batch_number
), b AS (
  SELECT c.run_id, c.batch_number, c.total, c.success, c.failed, coalesce(ids.n, 0) AS n, c.sent_at
  FROM c LEFT JOIN ids ON c.run_id = ids.run_id AND c.batch_number = ids.batch_number
)
SELECT run_id, batch_number,
  CAST(sum(total) OVER w AS BIGINT) AS last_offset, CAST(sum(total) OVER w AS BIGINT) AS processed,
  CAST(sum(success) OVER w AS BIGINT) AS success, CAST(sum(failed) OVER w AS BIGINT) AS failed,
  CAST(sum(n) OVER w AS BIGINT) AS failed_ids, sent_at AS updated_at
FROM b WINDOW w AS (PARTITION BY run_id ORDER BY batch_number ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
