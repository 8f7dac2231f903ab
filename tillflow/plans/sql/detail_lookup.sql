WITH k AS (SELECT DISTINCT id FROM stored_orders WHERE outlet_name = (SELECT outlet_name FROM outlets ORDER BY outlet_id LIMIT 1)),
d AS (SELECT DISTINCT * FROM order_docs),
ok AS (SELECT *, row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
       FROM d WHERE http_status = 200 AND json_valid(body))
SELECT k.id, ok.doc_id, ok.doc_id IS NOT NULL AS found FROM k LEFT JOIN ok ON ok.requested_id = k.id AND ok.rn = 1
