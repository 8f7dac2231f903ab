{pairs},
d AS (SELECT DISTINCT doc_id, http_status, body FROM order_docs),
dpairs AS (
  SELECT doc_id AS page_id, 0 AS ordinal, f.key AS field_name,
         CASE WHEN f.type = 'NULL' THEN NULL WHEN f.type = 'VARCHAR' THEN json_extract_string(f.value, '$') ELSE CAST(f.value AS VARCHAR) END AS value
  FROM d, json_each(d.body, '$.data') f
  WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'),
allp AS (SELECT * FROM pairs UNION ALL SELECT * FROM dpairs)
SELECT page_id, ordinal, field_name, value,
  CASE WHEN value IN ('0000-00-00 00:00:00', '0000-00-00') THEN NULL ELSE value END AS cleaned
FROM allp
