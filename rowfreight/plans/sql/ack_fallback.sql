WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM delivery_receipts WHERE http_status BETWEEN 200 AND 299),
f AS (SELECT receipt_id, record_indexes,
        CASE WHEN coalesce(json_valid(reply_body), false) AND json_type(reply_body, '$.results') = 'ARRAY' THEN 'results'
             WHEN coalesce(json_valid(reply_body), false) AND json_type(reply_body, '$.errors') = 'ARRAY' THEN 'errors'
             WHEN coalesce(json_valid(reply_body), false) THEN 'json' ELSE 'text' END AS ack_format FROM r)
SELECT receipt_id, ack_format, ack_format IN ('json', 'text') AS assumed,
       CASE WHEN ack_format IN ('json', 'text') THEN CAST(len(record_indexes) AS INTEGER) END AS success,
       CASE WHEN ack_format IN ('json', 'text') THEN 0 END AS failed
FROM f
