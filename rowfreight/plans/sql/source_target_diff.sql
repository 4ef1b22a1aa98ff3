WITH keyed AS (
  SELECT * FROM contact_export WHERE external_id IS NOT NULL AND trim(external_id) <> ''
), latest AS (
  SELECT *, count(*) OVER (PARTITION BY external_id) AS export_rows FROM keyed
  QUALIFY row_number() OVER (PARTITION BY external_id ORDER BY row_id DESC) = 1
), j AS (
  SELECT coalesce(e.external_id, t.external_id) AS external_id, e.external_id IS NOT NULL AS in_e,
         t.external_id IS NOT NULL AS in_t, coalesce(e.export_rows, 0) AS export_rows,
         list_filter([
           CASE WHEN e.full_name IS DISTINCT FROM t.full_name THEN 'full_name' END,
           CASE WHEN e.email IS DISTINCT FROM t.email THEN 'email' END,
           CASE WHEN e.department IS DISTINCT FROM t.department THEN 'department' END,
           CASE WHEN e.phone IS DISTINCT FROM t.phone THEN 'phone' END,
           CASE WHEN e.status IS DISTINCT FROM t.status THEN 'status' END], lambda x: x IS NOT NULL) AS diff
  FROM latest e FULL OUTER JOIN target_records t ON e.external_id = t.external_id
)
SELECT external_id,
       CASE WHEN NOT in_t THEN 'only_export' WHEN NOT in_e THEN 'only_target'
            WHEN len(diff) = 0 THEN 'same' ELSE 'different' END AS state,
       CASE WHEN in_e AND in_t THEN diff ELSE CAST([] AS VARCHAR[]) END AS differing,
       CAST(export_rows AS BIGINT) AS export_rows
FROM j
