-- shared: top-level fields of records of distinct usable order pages
WITH p AS (SELECT DISTINCT page_id, http_status, body FROM order_pages),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
r AS (SELECT page_id, CAST(d.key AS INTEGER) AS ordinal, d.value AS rec FROM u, json_each(u.body, '$.data') d),
pairs AS (
  SELECT page_id, ordinal, f.key AS field_name,
         CASE WHEN f.type = 'NULL' THEN NULL WHEN f.type = 'VARCHAR' THEN json_extract_string(f.value, '$') ELSE CAST(f.value AS VARCHAR) END AS value
  FROM r, json_each(r.rec) f)
