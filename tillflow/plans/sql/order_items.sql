{latest},
pg AS (SELECT DISTINCT page_id, outlet_name, http_status, body FROM order_pages),
po AS (SELECT json_extract_string(e.value, '$.id') AS order_id, min(outlet_name) AS outlet_name
       FROM pg, json_each(pg.body, '$.data') e
       WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY' GROUP BY 1),
li AS (SELECT i.*, try_cast(json_extract_string(l.body, '$.data.order_date') AS DATE) AS order_date, po.outlet_name
       FROM items i JOIN latest l USING (doc_id) JOIN po ON po.order_id = l.requested_id),
v AS (SELECT *, (SELECT map_from_entries(list(struct_pack(k := key, v := CASE WHEN type = 'NULL' THEN NULL WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') ELSE CAST(value AS VARCHAR) END)))
                 FROM json_each(li.item)) AS m FROM li)
SELECT nullif(m['id'], '') AS id, nullif(m['sales_order_id'], '') AS sales_order_id, nullif(m['product_id'], '') AS product_id,
  nullif(m['product_name'], '') AS product_name, nullif(m['product_sku'], '') AS product_sku,
  CASE WHEN regexp_full_match(trim(m['qty']), '-?\d+(\.0+)?') THEN try_cast(regexp_extract(m['qty'], '^(-?\d+)', 1) AS INTEGER) END AS qty,
  try_cast(nullif(m['price'], '') AS DECIMAL(18,2)) AS price, try_cast(nullif(m['amount'], '') AS DECIMAL(18,2)) AS amount,
  try_cast(nullif(m['discount'], '') AS DECIMAL(18,2)) AS discount,
  try_cast(replace(nullif(m['fprice'], ''), '.', '') AS DECIMAL(18,2)) AS fprice,
  try_cast(replace(nullif(m['famount'], ''), '.', '') AS DECIMAL(18,2)) AS famount,
  nullif(m['note'], '') AS note, nullif(m['status'], '') AS status,
  CASE WHEN regexp_full_match(m['created_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(m['created_time'] AS TIMESTAMP) END AS created_time,
  CASE WHEN regexp_full_match(m['modified_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(m['modified_time'] AS TIMESTAMP) END AS modified_time,
  nullif(m['products'], '') AS products, order_date, outlet_name
FROM v
