WITH e AS (SELECT DISTINCT * FROM audit_events),
a AS (
  SELECT job_id, run_id,
    coalesce(sum(success_count) FILTER (WHERE type = 'batch_complete'), 0) AS success,
    coalesce(sum(failure_count) FILTER (WHERE type = 'batch_complete'), 0) AS load_failed,
    count(*) FILTER (WHERE type = 'record_failure' AND batch_number IS NULL AND record_id IS NULL) AS rejected,
    bool_or(type IN ('job_complete', 'job_error')) AS finished, max(timestamp) AS last_event_at
  FROM e GROUP BY job_id, run_id
)
SELECT job_id, run_id, CAST(success + load_failed + rejected AS BIGINT) AS processed, CAST(success AS BIGINT) AS success,
  CAST(load_failed AS BIGINT) AS load_failed, CAST(rejected AS BIGINT) AS rejected,
  CASE WHEN success + load_failed + rejected = 0 THEN 0.0 ELSE success * 100.0 / (success + load_failed + rejected) END AS success_rate,
  finished, last_event_at
FROM a
