SELECT page_id, job_id, chain_id,
  CASE WHEN http_status IS NULL OR http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
       WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json' ELSE 'ok' END AS outcome
FROM api_pages
