WITH d AS (SELECT doc_id, body FROM catalog_docs WHERE http_status = 200 AND json_valid(body) AND entity = 'products_combo_detail'),
o AS (SELECT doc_id, e.key AS outer_key, e.value AS grp FROM d, json_each(d.body, '$.data.items') e
      WHERE json_type(body, '$.data.items') IN ('ARRAY', 'OBJECT'))
SELECT doc_id, outer_key, i.key AS inner_key,
  CASE WHEN i.type = 'VARCHAR' THEN json_extract_string(i.value, '$') ELSE CAST(i.value AS VARCHAR) END AS value
FROM o, json_each(o.grp) i WHERE json_type(grp) IN ('ARRAY', 'OBJECT')
