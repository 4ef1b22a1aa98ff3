WITH m AS (SELECT job_id, count(DISTINCT position) AS n FROM field_maps GROUP BY 1),
r AS (
  SELECT j.job_id, coalesce(m.n, 0) AS mapping_count,
         CASE WHEN trim(coalesce(j.job_name, '')) = '' THEN 'empty_name'
              WHEN coalesce(m.n, 0) = 0 THEN 'empty_mapping'
              WHEN j.source_type NOT IN ('csv', 'restapi') THEN 'unsupported_source'
              WHEN j.batch_size IS NOT NULL AND j.batch_size < 1 THEN 'bad_batch_size'
              WHEN j.source_type = 'restapi' AND j.paging = 'cursor' AND coalesce(j.next_cursor_path, '') = ''
                THEN 'bad_paging' END AS failed_rule
  FROM jobs j LEFT JOIN m ON j.job_id = m.job_id
)
SELECT job_id, failed_rule IS NULL AS valid, failed_rule, CAST(mapping_count AS BIGINT) AS mapping_count FROM r
