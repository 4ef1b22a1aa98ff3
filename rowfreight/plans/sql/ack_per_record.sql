WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM delivery_receipts WHERE http_status BETWEEN 200 AND 299),
k AS (SELECT receipt_id, record_indexes, json_extract(reply_body, '$.results[*]') AS items
      FROM r WHERE json_valid(reply_body) AND json_type(reply_body, '$.results') = 'ARRAY'),
e AS (SELECT receipt_id, record_indexes, unnest(items) AS x, unnest(range(len(items))) AS position FROM k),
s AS (SELECT *, json_type(x, '$.status') IS DISTINCT FROM 'VARCHAR' OR json_extract_string(x, '$.status') = 'success' AS ok FROM e)
SELECT receipt_id, CAST(position AS INTEGER) AS position, record_indexes[position + 1] AS record_index, ok,
       CASE WHEN NOT ok THEN coalesce(CASE WHEN json_type(x, '$.error') = 'VARCHAR' THEN json_extract_string(x, '$.error') END, 'Unknown error') END AS error,
       CASE WHEN json_type(x, '$.id') = 'VARCHAR' THEN json_extract_string(x, '$.id') END AS returned_id
FROM s
