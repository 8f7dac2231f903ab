{latest},
pg AS (SELECT DISTINCT page_id, outlet_name, http_status, body FROM order_pages),
po AS (SELECT json_extract_string(e.value, '$.id') AS order_id, min(outlet_name) AS outlet_name
       FROM pg, json_each(pg.body, '$.data') e
       WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY' GROUP BY 1),
li AS (SELECT i.item, try_cast(json_extract_string(l.body, '$.data.order_date') AS DATE) AS order_date, po.outlet_name
       FROM items i JOIN latest l USING (doc_id) JOIN po ON po.order_id = l.requested_id
       WHERE json_extract_string(l.body, '$.data.status') IS DISTINCT FROM 'X'),
v AS (SELECT outlet_name, order_date, nullif(json_extract_string(item, '$.product_id'), '') AS product_id,
        nullif(json_extract_string(item, '$.product_name'), '') AS product_name,
        CASE WHEN regexp_full_match(trim(json_extract_string(item, '$.qty')), '-?\d+(\.0+)?')
             THEN try_cast(regexp_extract(json_extract_string(item, '$.qty'), '^(-?\d+)', 1) AS INTEGER) END AS qty,
        try_cast(nullif(json_extract_string(item, '$.amount'), '') AS DECIMAL(18,2)) AS amount,
        nullif(json_extract_string(item, '$.status'), '') AS status
      FROM li)
SELECT outlet_name, order_date, product_id, max(product_name) AS product_name, count(*) AS lines,
  CAST(sum(qty) AS BIGINT) AS quantity, CAST(sum(amount) AS DECIMAL(28,2)) AS amount
FROM v WHERE status = 'A' GROUP BY outlet_name, order_date, product_id
