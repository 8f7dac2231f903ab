{latest}
SELECT try_cast(json_extract_string(body, '$.data.id') AS BIGINT) AS id, json_extract_string(body, '$.data.order_no') AS order_no,
  try_cast(json_extract_string(body, '$.data.store_id') AS INTEGER) AS store_id,
  try_cast(json_extract_string(body, '$.data.order_date') AS DATE) AS order_date,
  json_extract_string(body, '$.data.order_time') AS order_time,
  try_cast(json_extract_string(body, '$.data.customer_id') AS INTEGER) AS customer_id,
  json_extract_string(body, '$.data.customer_name') AS customer_name,
  try_cast(json_extract_string(body, '$.data.total_amount') AS DECIMAL(18,2)) AS total_amount,
  try_cast(replace(regexp_replace(json_extract_string(body, '$.data.ftotal_amount'), '^IDR ', ''), '.', '') AS DECIMAL(18,2)) AS ftotal_amount,
  json_extract_string(body, '$.data.status') AS status,
  try_cast(json_extract_string(body, '$.data.modified_time') AS TIMESTAMP) AS modified_time,
  try_cast(json_extract_string(body, '$.data.total_item_qty') AS INTEGER) AS total_item_qty,
  CASE WHEN json_type(body, '$.data.orderitems') <> 'NULL' THEN CAST(json_extract(body, '$.data.orderitems') AS VARCHAR) END AS orderitems,
  doc_id
FROM latest
