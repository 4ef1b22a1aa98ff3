SELECT DISTINCT ON (receipt_id) receipt_id, run_id, batch_number, attempt,
  CASE WHEN http_status BETWEEN 200 AND 299 THEN 'ok' WHEN http_status = 429 THEN 'rate_limited'
       WHEN http_status IN (401, 403) THEN 'fatal' ELSE 'retryable' END AS class,
  CASE WHEN regexp_matches(regexp_replace(retry_after, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
       THEN TRY_CAST(regexp_replace(retry_after, '^\s+|\s+$', '', 'g') AS BIGINT) END AS retry_after_secs
FROM delivery_receipts
