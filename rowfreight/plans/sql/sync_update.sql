WITH keyed AS (
  SELECT * FROM contact_export WHERE external_id IS NOT NULL AND trim(external_id) <> ''
), lasts AS (
  SELECT * FROM keyed QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY row_id DESC) = 1
)
SELECT external_id, full_name, email, department, phone, status, 'export' AS origin, row_id FROM lasts
UNION ALL
SELECT external_id, full_name, email, department, phone, status, 'target', CAST(NULL AS BIGINT)
FROM target_records WHERE external_id NOT IN (SELECT external_id FROM lasts)
