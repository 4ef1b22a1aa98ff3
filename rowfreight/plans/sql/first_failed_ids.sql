WITH p AS (
  SELECT path, content FROM state_files
  WHERE path LIKE '%.checkpoint.json' AND json_valid(content) AND json_type(content) = 'OBJECT'
), f AS (
  SELECT path,
    json_extract_string(content, '$.job_id') AS job_id,
    json_type(content, '$.job_id') AS t_job,
    json_type(content, '$.last_offset') AS t1, json_type(content, '$.total_processed') AS t2,
    json_type(content, '$.success_count') AS t3, json_type(content, '$.failed_count') AS t4,
    json_type(content, '$.failed_record_ids') AS t_ids, json_type(content, '$.timestamp') AS t_ts,
    json_extract_string(content, '$.timestamp') AS ts, content
  FROM p
), ok AS (
  SELECT path, job_id,
    CAST(json_extract(content, '$.last_offset') AS BIGINT) AS last_offset,
    CAST(json_extract(content, '$.total_processed') AS BIGINT) AS total_processed,
    CAST(json_extract(content, '$.success_count') AS BIGINT) AS success_count,
    CAST(json_extract(content, '$.failed_count') AS BIGINT) AS failed_count,
    json_array_length(content, '$.failed_record_ids') AS failed_ids,
    CAST(json_extract(content, '$.failed_record_ids') AS VARCHAR[]) AS ids,
    TRY_CAST(ts AS TIMESTAMPTZ) AS updated_at
  FROM f
  WHERE t_job = 'VARCHAR' AND t_ids = 'ARRAY' AND t_ts = 'VARCHAR'
    AND t1 IN ('UBIGINT', 'BIGINT') AND t2 IN ('UBIGINT', 'BIGINT') AND t3 IN ('UBIGINT', 'BIGINT') AND t4 IN ('UBIGINT', 'BIGINT')
    AND regexp_matches(ts, '^\d{4}-\d{2}-\d{2}[Tt ]\d{2}:\d{2}:\d{2}(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$')
)
SELECT path, job_id, CAST(pos AS INTEGER) AS position, ids[pos] AS record_id,
       CAST(greatest(len(ids) - 10, 0) AS BIGINT) AS more
FROM (SELECT *, unnest(range(1, least(len(ids), 10) + 1)) AS pos FROM ok WHERE updated_at IS NOT NULL)
