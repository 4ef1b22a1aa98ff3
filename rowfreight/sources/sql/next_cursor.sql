WITH p AS (
  SELECT a.page_id, a.chain_id, a.request_seq, a.body, j.next_cursor_path AS path
  FROM api_pages a JOIN jobs j ON a.job_id = j.job_id
  WHERE j.source_type = 'restapi' AND j.paging = 'cursor'
    AND a.http_status BETWEEN 200 AND 299 AND coalesce(json_valid(a.body), false)
), v AS (
  SELECT *, json_type(body, '$.' || path) AS t FROM p
)
SELECT page_id, chain_id, request_seq,
  CASE WHEN t = 'VARCHAR' THEN json_extract_string(body, '$.' || path)
       WHEN t IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract(body, '$.' || path) AS VARCHAR) END AS next_cursor
FROM v
