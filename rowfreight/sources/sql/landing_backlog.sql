WITH f AS (
  SELECT job_id, file_path, CAST(timezone('UTC', min(landed_at)) AS DATE) AS day, count(*) AS lines
  FROM csv_lines GROUP BY job_id, file_path
), d AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(file_path, '(^|/)(\d{4}-\d{2}-\d{2})(/|$)', 2), '') AS DATE) AS folder_day FROM f
)
SELECT job_id, day, count(*) AS files, CAST(sum(lines) AS BIGINT) AS lines,
       count(*) FILTER (WHERE folder_day IS NOT NULL AND day - folder_day > 1) AS late_files
FROM d GROUP BY job_id, day
