{cdocs},
outer_ AS (SELECT outlet_name, doc_id, o.value AS grp FROM cdl, json_each(cdl.body, '$.data.items') o
           WHERE entity = 'products_combo_detail' AND json_type(body, '$.data.items') IN ('ARRAY', 'OBJECT')),
leaf AS (SELECT outlet_name, doc_id, i.value AS c FROM outer_, json_each(outer_.grp) i
         WHERE json_type(grp) IN ('ARRAY', 'OBJECT') AND json_type(i.value) = 'OBJECT')
SELECT try_cast(nullif(json_extract_string(c, '$.id'), '') AS INTEGER) AS id,
  try_cast(nullif(json_extract_string(c, '$.product_combo_id'), '') AS INTEGER) AS product_combo_id, outlet_name
FROM leaf WHERE NOT coalesce(outlet_name = (SELECT outlet_name FROM outlets ORDER BY outlet_id LIMIT 1), false)
