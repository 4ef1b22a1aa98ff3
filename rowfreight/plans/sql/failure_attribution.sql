WITH d AS (
  SELECT * FROM (SELECT DISTINCT ON (receipt_id) * FROM delivery_receipts)
  QUALIFY row_number() OVER (PARTITION BY run_id, batch_number ORDER BY attempt DESC, receipt_id) = 1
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
), f AS (SELECT * FROM whole UNION ALL SELECT * FROM per_record UNION ALL SELECT * FROM listed)
SELECT run_id, job_id, batch_number, position, record_index, error FROM f
