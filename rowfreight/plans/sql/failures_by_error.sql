SELECT error, count(*) AS failures, count(DISTINCT run_id) AS runs,
       coalesce(list_sort(list_distinct(list(record_id) FILTER (WHERE record_id IS NOT NULL))), CAST([] AS VARCHAR[])) AS record_ids
FROM (SELECT DISTINCT * FROM audit_events) WHERE type = 'record_failure'
GROUP BY error
