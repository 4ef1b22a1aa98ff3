WITH k AS (SELECT external_id, count(*) AS n FROM contact_export WHERE external_id IS NOT NULL GROUP BY 1),
f AS (SELECT lower(trim(external_id)) AS fold, count(*) AS keys FROM k GROUP BY 1)
SELECT
  (SELECT count(*) FROM contact_export) AS rows,
  (SELECT count(*) FROM contact_export WHERE external_id IS NULL) AS null_keys,
  (SELECT count(*) FROM contact_export WHERE external_id IS NOT NULL AND trim(external_id) = '') AS blank_keys,
  (SELECT count(*) FROM k) AS distinct_keys,
  (SELECT count(*) FROM k WHERE n > 1) AS repeated_keys,
  (SELECT coalesce(sum(keys), 0) FROM f WHERE keys > 1) AS fold_collisions,
  (SELECT coalesce(max(n), 0) FROM k) AS max_copies
