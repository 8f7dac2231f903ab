{cdocs}
SELECT outlet_name, try_cast(json_extract_string(body, '$.data.id') AS INTEGER) AS id, json_extract_string(body, '$.data.name') AS name,
  json_extract_string(body, '$.data.sku') AS sku, try_cast(json_extract_string(body, '$.data.store_id') AS INTEGER) AS store_id,
  try_cast(json_extract_string(body, '$.data.sell_price') AS DECIMAL(18,2)) AS sell_price,
  json_extract_string(body, '$.data.fsell_price') AS fsell_price,
  try_cast(json_extract_string(body, '$.data.stock_qty') AS DECIMAL(18,2)) AS stock_qty,
  try_cast(json_extract_string(body, '$.data.weight') AS DECIMAL(18,4)) AS weight,
  json_extract_string(body, '$.data.variant') AS variant, json_extract_string(body, '$.data.branches_stock_info') AS branches_stock_info,
  run_id
FROM cdl WHERE entity = 'products_detail'
