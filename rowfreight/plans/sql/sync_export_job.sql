WITH e AS (
  SELECT row_id, external_id,
         external_id IS NULL OR trim(external_id) = '' AS missing,
         row_number() OVER (PARTITION BY external_id ORDER BY row_id) AS n
  FROM contact_export
)
SELECT row_id, external_id,
       CASE WHEN missing THEN 'rejected'
            WHEN external_id IN (SELECT external_id FROM target_records) THEN 'skipped'
            WHEN n = 1 THEN 'inserted' ELSE 'skipped' END AS action,
       CASE WHEN missing THEN 'Missing sync key' END AS error
FROM e
