WITH r AS (
  SELECT DISTINCT ON (receipt_id) *,
    CASE WHEN http_status BETWEEN 200 AND 299 THEN 'ok' WHEN http_status = 429 THEN 'rate_limited'
         WHEN http_status IN (401, 403) THEN 'fatal' ELSE 'retryable' END AS class,
    CAST(timezone('UTC', sent_at) AS DATE) AS day
  FROM delivery_receipts
)
SELECT job_id, day, count(*) AS attempts,
  count(*) FILTER (WHERE class = 'ok') AS ok,
  count(*) FILTER (WHERE class = 'rate_limited') AS rate_limited,
  count(*) FILTER (WHERE class = 'fatal') AS fatal,
  count(*) FILTER (WHERE class = 'retryable') AS retryable,
  CAST(coalesce(sum(len(record_indexes)) FILTER (WHERE class = 'ok'), 0) AS BIGINT) AS records_acked,
  (count(*) - count(DISTINCT (run_id, batch_number))) / count(*) AS retry_share
FROM r GROUP BY job_id, day
