WITH p AS (SELECT DISTINCT page_id, http_status, body FROM order_pages),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
d AS (SELECT DISTINCT doc_id, http_status, body FROM order_docs)
SELECT 'list' AS kind, page_id AS source_id, CAST(e.key AS INTEGER) AS ordinal, CAST(e.value AS VARCHAR) AS record
FROM u, json_each(u.body, '$.data') e
UNION ALL
SELECT 'detail', doc_id, 0, CAST(json_extract(body, '$.data') AS VARCHAR) FROM d
WHERE http_status = 200 AND json_valid(body) AND json_extract(body, '$.data') IS NOT NULL AND json_type(body, '$.data') <> 'NULL'
