WITH RECURSIVE up(run_id, family) AS (
  SELECT run_id, run_id FROM job_runs
  WHERE resumed_from IS NULL OR resumed_from NOT IN (SELECT run_id FROM job_runs)
  UNION ALL
  SELECT c.run_id, up.family FROM job_runs c JOIN up ON c.resumed_from = up.run_id
), oks AS (
  SELECT DISTINCT ON (receipt_id) * FROM delivery_receipts WHERE http_status BETWEEN 200 AND 299
)
SELECT up.family, o.job_id, o.batch_number, CAST(count(*) AS INTEGER) AS acks,
       min(o.sent_at) AS first_ack, max(o.sent_at) AS last_ack, list_sort(list_distinct(list(o.run_id))) AS runs
FROM oks o JOIN up ON o.run_id = up.run_id
GROUP BY up.family, o.job_id, o.batch_number HAVING count(*) > 1
