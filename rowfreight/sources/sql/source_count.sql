WITH f AS (
  SELECT l.job_id, l.file_path, count(DISTINCT l.line_no) AS physical_lines,
         coalesce(any_value(j.has_header), true) AS hh
  FROM csv_lines l JOIN jobs j ON l.job_id = j.job_id AND j.source_type = 'csv'
  GROUP BY l.job_id, l.file_path
)
SELECT job_id, file_path, CAST(physical_lines AS BIGINT) AS physical_lines,
       CAST(CASE WHEN hh THEN physical_lines - 1 ELSE physical_lines END AS BIGINT) AS estimate,
       CAST(sum(CASE WHEN hh THEN physical_lines - 1 ELSE physical_lines END) OVER (PARTITION BY job_id) AS BIGINT) AS job_estimate
FROM f
