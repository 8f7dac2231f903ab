{cdocs}
SELECT outlet_name, try_cast(json_extract_string(body, '$.data.id') AS INTEGER) AS id,
  try_cast(json_extract_string(body, '$.data.store_id') AS INTEGER) AS store_id,
  json_extract_string(body, '$.data.name') AS name, json_extract_string(body, '$.data.sku') AS sku,
  try_cast(json_extract_string(body, '$.data.sell_price') AS DECIMAL(18,2)) AS sell_price,
  json_extract_string(body, '$.data.fsell_price') AS fsell_price,
  try_cast(json_extract_string(body, '$.data.buy_price') AS DECIMAL(18,2)) AS buy_price,
  try_cast(json_extract_string(body, '$.data.min_order') AS INTEGER) AS min_order,
  try_cast(json_extract_string(body, '$.data.max_order') AS INTEGER) AS max_order,
  try_cast(json_extract_string(body, '$.data.weight') AS DECIMAL(18,4)) AS weight,
  CASE WHEN json_type(body, '$.data.items') <> 'NULL' THEN CAST(json_extract(body, '$.data.items') AS VARCHAR) END AS items,
  run_id
FROM cdl WHERE entity = 'products_combo_detail'
