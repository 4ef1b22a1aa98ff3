WITH r AS (SELECT DISTINCT ON (receipt_id) * FROM delivery_receipts WHERE http_status BETWEEN 200 AND 299),
k AS (SELECT receipt_id, record_indexes, json_extract(reply_body, '$.errors[*]') AS items,
             CASE WHEN json_type(reply_body, '$.created') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(reply_body, '$.created') AS HUGEINT) >= 0
                  THEN CAST(json_extract(reply_body, '$.created') AS BIGINT) ELSE 0 END AS created
      FROM r WHERE json_valid(reply_body) AND json_type(reply_body, '$.results') IS DISTINCT FROM 'ARRAY'
        AND json_type(reply_body, '$.errors') = 'ARRAY')
SELECT receipt_id, CAST(len(record_indexes) AS INTEGER) AS sent, created, CAST(len(items) AS INTEGER) AS failed,
       CAST(len(record_indexes) - created - len(items) AS BIGINT) AS unaccounted,
       list_transform(items, lambda x: record_indexes[
         CASE WHEN json_type(x, '$.index') IN ('UBIGINT', 'BIGINT') AND CAST(json_extract(x, '$.index') AS HUGEINT) >= 0
              THEN CAST(json_extract(x, '$.index') AS BIGINT) ELSE 0 END + 1]) AS failed_indexes
FROM k
