{cdocs},
outer_ AS (SELECT outlet_name, doc_id, o.value AS grp FROM cdl, json_each(cdl.body, '$.data.items') o
           WHERE entity = 'products_combo_detail' AND json_type(body, '$.data.items') IN ('ARRAY', 'OBJECT')),
leaf AS (SELECT outlet_name, doc_id, i.value AS c FROM outer_, json_each(outer_.grp) i
         WHERE json_type(grp) IN ('ARRAY', 'OBJECT') AND json_type(i.value) = 'OBJECT')
SELECT try_cast(nullif(json_extract_string(c, '$.id'), '') AS INTEGER) AS id,
  try_cast(nullif(json_extract_string(c, '$.parent_id'), '') AS INTEGER) AS parent_id,
  try_cast(nullif(json_extract_string(c, '$.product_combo_id'), '') AS INTEGER) AS product_combo_id,
  try_cast(nullif(json_extract_string(c, '$.product_id'), '') AS INTEGER) AS product_id,
  try_cast(nullif(json_extract_string(c, '$.product_variant_id'), '') AS INTEGER) AS product_variant_id,
  try_cast(nullif(json_extract_string(c, '$.qty'), '') AS INTEGER) AS qty,
  try_cast(nullif(json_extract_string(c, '$.view_order'), '') AS INTEGER) AS view_order,
  nullif(json_extract_string(c, '$.product_name'), '') AS product_name, nullif(json_extract_string(c, '$.product_sku'), '') AS product_sku,
  nullif(json_extract_string(c, '$.product_group_name'), '') AS product_group_name,
  nullif(json_extract_string(c, '$.product_has_variant'), '') AS product_has_variant, outlet_name, doc_id
FROM leaf
