-- shared: newest usable order document per requested id
WITH d AS (SELECT DISTINCT * FROM order_docs),
ok AS (SELECT *, row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
       FROM d WHERE http_status = 200 AND json_valid(body)),
latest AS (SELECT doc_id, requested_id, run_id, body FROM ok WHERE rn = 1),
items AS (SELECT doc_id, CAST(e.key AS INTEGER) AS ordinal, e.value AS item FROM latest, json_each(latest.body, '$.data.orderitems') e
          WHERE json_type(latest.body, '$.data.orderitems') = 'ARRAY')
