WITH r AS (
  SELECT DISTINCT ON (receipt_id) *,
    CASE WHEN http_status BETWEEN 200 AND 299 THEN 'ok' WHEN http_status = 429 THEN 'rate_limited'
         WHEN http_status IN (401, 403) THEN 'fatal' ELSE 'retryable' END AS class,
    CASE WHEN regexp_matches(regexp_replace(retry_after, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
         THEN TRY_CAST(regexp_replace(retry_after, '^\s+|\s+$', '', 'g') AS BIGINT) END AS ra
  FROM delivery_receipts
), b AS (
  SELECT run_id, job_id, batch_number, count(DISTINCT attempt) AS attempts,
         bool_or(coalesce(http_status BETWEEN 200 AND 299, false)) AS delivered,
         arg_max(class, (attempt, -receipt_id)) AS final_class,
         min(CASE WHEN attempt = 1 THEN coalesce(ra, 1) END) AS fw
  FROM r GROUP BY run_id, job_id, batch_number
)
SELECT b.run_id, b.job_id, b.batch_number, CAST(b.attempts AS INTEGER) AS attempts,
       CAST(coalesce(j.max_retries, 3) AS INTEGER) AS max_attempts, b.delivered, b.final_class,
       CASE WHEN b.delivered THEN 'success' WHEN b.final_class = 'fatal' THEN 'fatal'
            WHEN b.attempts >= coalesce(j.max_retries, 3) THEN 'exhausted' ELSE 'stopped' END AS stopped_by,
       CASE WHEN b.attempts > 1 THEN CAST(b.fw AS BIGINT) END AS first_wait_secs
FROM b LEFT JOIN jobs j ON b.job_id = j.job_id
