WITH keyed AS (
  SELECT * FROM contact_export WHERE external_id IS NOT NULL AND trim(external_id) <> ''
), firsts AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY row_id) = 1
)
SELECT external_id, full_name, email, department, phone, status, 'target' AS origin, CAST(NULL AS BIGINT) AS row_id
FROM target_records
UNION ALL
SELECT external_id, full_name, email, department, phone, status, 'export', row_id
FROM firsts WHERE external_id NOT IN (SELECT external_id FROM target_records)
