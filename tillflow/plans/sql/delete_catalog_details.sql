{catalog},
{cdocs_body},
o AS (SELECT outlet_name FROM outlets ORDER BY outlet_id LIMIT 1),
det AS (SELECT entity, outlet_name, try_cast(json_extract_string(body, '$.data.id') AS INTEGER) AS id FROM cdl
        WHERE entity IN ('products_detail', 'products_combo_detail')),
doomed AS (SELECT DISTINCT CASE entity WHEN 'products' THEN 'products_detail' ELSE 'products_combo_detail' END AS entity,
             outlet_name, try_cast(json_extract_string(rec, '$.id') AS INTEGER) AS id
           FROM snap WHERE entity IN ('products', 'products_combo') AND outlet_name = (SELECT outlet_name FROM o))
SELECT det.entity, det.outlet_name, det.id FROM det
WHERE NOT EXISTS (SELECT 1 FROM doomed x WHERE x.entity = det.entity AND x.outlet_name = det.outlet_name AND x.id = det.id)
