SELECT external_id, row_id, full_name, email, department, phone, status, copies
FROM (
  SELECT *, count(*) OVER (PARTITION BY external_id) AS copies,
         row_number() OVER (PARTITION BY external_id ORDER BY row_id) AS n
  FROM contact_export WHERE external_id IS NOT NULL
) WHERE n = 1
