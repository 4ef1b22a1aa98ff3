WITH e AS (
  SELECT row_id, external_id,
         external_id IS NULL OR trim(external_id) = '' AS missing,
         row_number() OVER (PARTITION BY external_id ORDER BY row_id) AS n
  FROM contact_export
)
SELECT row_id, external_id,
       CASE WHEN NOT missing AND external_id NOT IN (SELECT external_id FROM target_records) AND n = 1
            THEN 'inserted' ELSE 'rejected' END AS result,
       CASE WHEN missing THEN 'Missing sync key'
            WHEN external_id IN (SELECT external_id FROM target_records) THEN 'Key exists in target'
            WHEN n > 1 THEN 'Duplicate key' END AS error
FROM e
