SELECT type, count(*) AS events, count(DISTINCT job_id) AS jobs, min(timestamp) AS first_at, max(timestamp) AS last_at
FROM (SELECT DISTINCT * FROM audit_events)
WHERE timestamp > TIMESTAMPTZ '2026-03-01 00:00:00+00'
GROUP BY type
