-- shared: order lines unnested from repaired legacy item text of stored details, all outlets and days
WITH ld AS (
  SELECT d.id AS detail_id, d.order_date, h.outlet_name, h.id AS header_id,
    replace(replace(replace(replace(replace(replace(replace(replace(d.orderitems,
      'NULL', 'null'), 'pedas""', 'pedas"'), ': p', ': "p'), 'pedas" ', 'pedas '), 'panas""', 'panas"'),
      'None', 'null'), ': j', ': "j'), '"note": n', '"note": "n') AS repaired
  FROM stored_order_details d LEFT JOIN stored_orders h ON d.id = try_cast(h.id AS BIGINT)),
li AS (SELECT detail_id, order_date, outlet_name, header_id, e.value AS item FROM ld, json_each(ld.repaired) e
       WHERE json_valid(repaired) AND json_type(repaired) = 'ARRAY'),
lv AS (SELECT *, (SELECT map_from_entries(list(struct_pack(k := key, v := CASE WHEN type = 'NULL' THEN NULL
                    WHEN type = 'VARCHAR' THEN json_extract_string(value, '$') ELSE CAST(value AS VARCHAR) END)))
                  FROM json_each(li.item)) AS m,
                 json_type(li.item, '$.products') AS products_type FROM li),
lines AS (
  SELECT nullif(m['id'], '') AS id, nullif(m['sales_order_id'], '') AS sales_order_id, nullif(m['product_id'], '') AS product_id,
    CASE WHEN regexp_full_match(trim(m['qty']), '-?\d+(\.0+)?') THEN try_cast(regexp_extract(m['qty'], '^(-?\d+)', 1) AS INTEGER) END AS qty,
    try_cast(nullif(m['price'], '') AS DECIMAL(18,2)) AS price, try_cast(nullif(m['amount'], '') AS DECIMAL(18,2)) AS amount,
    try_cast(replace(nullif(m['famount'], ''), '.', '') AS DECIMAL(18,2)) AS famount,
    try_cast(nullif(m['fprice'], '') AS DECIMAL(18,2)) AS fprice,
    nullif(m['note'], '') AS note,
    CASE WHEN regexp_full_match(m['modified_time'], '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(m['modified_time'] AS TIMESTAMP) END AS modified_time,
    CASE WHEN products_type IN ('ARRAY', 'OBJECT') THEN NULL ELSE nullif(m['products'], '') END AS products,
    order_date, outlet_name, header_id, nullif(m['status'], '') AS status
  FROM lv)
