WITH d AS (SELECT DISTINCT doc_id, http_status, body FROM order_docs),
items AS (SELECT doc_id, CAST(e.key AS INTEGER) AS ordinal, e.value AS item FROM d, json_each(d.body, '$.data.orderitems') e
          WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data.orderitems') = 'ARRAY'),
f AS (SELECT doc_id, ordinal, 'item.' || k.key AS field_name,
        CASE WHEN k.type = 'NULL' THEN NULL WHEN k.type = 'VARCHAR' THEN json_extract_string(k.value, '$') ELSE CAST(k.value AS VARCHAR) END AS value
      FROM items, json_each(items.item) k)
SELECT doc_id, ordinal, field_name, value, CASE WHEN value IN ('None', '''''') THEN NULL ELSE value END AS cleaned FROM f
