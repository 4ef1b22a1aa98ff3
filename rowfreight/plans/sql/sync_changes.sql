WITH lasts AS (
  SELECT * FROM contact_export WHERE external_id IS NOT NULL AND trim(external_id) <> ''
  QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY row_id DESC) = 1
), j AS (
  SELECT e.external_id, e.row_id, t.external_id IS NULL AS is_new,
         list_filter([
           CASE WHEN e.full_name IS DISTINCT FROM t.full_name THEN 'full_name' END,
           CASE WHEN e.email IS DISTINCT FROM t.email THEN 'email' END,
           CASE WHEN e.department IS DISTINCT FROM t.department THEN 'department' END,
           CASE WHEN e.phone IS DISTINCT FROM t.phone THEN 'phone' END,
           CASE WHEN e.status IS DISTINCT FROM t.status THEN 'status' END], lambda x: x IS NOT NULL) AS diff
  FROM lasts e LEFT JOIN target_records t ON e.external_id = t.external_id
)
SELECT external_id, row_id,
       CASE WHEN is_new THEN 'new' ELSE 'changed' END AS change,
       CASE WHEN is_new THEN CAST([] AS VARCHAR[]) ELSE diff END AS changed_columns
FROM j WHERE is_new OR len(diff) > 0
