WITH RECURSIVE up(run_id, family) AS (
  SELECT run_id, run_id FROM job_runs
  WHERE resumed_from IS NULL OR resumed_from NOT IN (SELECT run_id FROM job_runs)
  UNION ALL
  SELECT c.run_id, up.family FROM job_runs c JOIN up ON c.resumed_from = up.run_id
), taken AS (
  SELECT DISTINCT ON (receipt_id) * FROM delivery_receipts WHERE http_status BETWEEN 200 AND 299
), reply AS (
  SELECT *, CASE WHEN json_valid(reply_body) THEN reply_body END AS body FROM taken
), shaped AS (
  SELECT *, len(record_indexes) AS sent,
         CASE WHEN json_type(body, '$.results') = 'ARRAY' THEN json_extract(body, '$.results[*]') END AS results,
         CASE WHEN json_type(body, '$.errors') = 'ARRAY' THEN
           list_transform(json_extract(body, '$.errors[*]'), lambda x:
             CASE WHEN json_type(x, '$.index') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(x, '$.index') AS HUGEINT) >= 0
                  THEN CAST(json_extract(x, '$.index') AS HUGEINT) ELSE 0 END) END AS refused,
         CASE WHEN json_type(body, '$.created') IN ('UBIGINT', 'BIGINT')
              THEN greatest(CAST(json_extract(body, '$.created') AS HUGEINT), 0) ELSE 0 END AS created
  FROM reply
), placed AS (
  SELECT *, unnest(range(sent)) AS position FROM shaped
), judged AS (
  SELECT *, results[position + 1] AS item,
         CASE WHEN results IS NOT NULL THEN
                CASE WHEN position >= len(results) THEN 'unaccounted'
                     WHEN json_type(results[position + 1], '$.status') IS DISTINCT FROM 'VARCHAR'
                       OR json_extract_string(results[position + 1], '$.status') = 'success' THEN 'loaded' ELSE 'failed' END
              WHEN refused IS NOT NULL THEN
                CASE WHEN list_contains(refused, position) THEN 'failed'
                     WHEN created >= sent - len(list_distinct(list_filter(refused, lambda i: i < sent))) THEN 'loaded'
                     ELSE 'unaccounted' END
              ELSE 'loaded' END AS outcome
  FROM placed
)
SELECT coalesce(up.family, j.run_id) AS family, j.job_id, j.receipt_id, CAST(j.position AS INTEGER) AS position,
       j.record_indexes[j.position + 1] AS record_index,
       CASE WHEN json_type(j.item, '$.id') = 'VARCHAR' THEN json_extract_string(j.item, '$.id') END AS target_id,
       j.outcome = 'loaded' AS certain, j.sent_at AS created_at
FROM judged j LEFT JOIN up ON j.run_id = up.run_id
WHERE j.outcome <> 'failed'
