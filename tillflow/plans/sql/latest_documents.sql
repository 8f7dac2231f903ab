WITH d AS (SELECT DISTINCT * FROM order_docs),
ok AS (SELECT * FROM d WHERE http_status = 200 AND json_valid(body)
       AND try_cast(json_extract_string(body, '$.data.id') AS DECIMAL(38,0)) = try_cast(requested_id AS DECIMAL(38,0))),
best AS (SELECT *, row_number() OVER (PARTITION BY requested_id ORDER BY fetched_at DESC, doc_id DESC) AS rn FROM ok),
copies AS (SELECT requested_id, count(DISTINCT doc_id) AS copies FROM d GROUP BY requested_id)
SELECT b.requested_id, b.doc_id, b.run_id, b.fetched_at, c.copies FROM best b JOIN copies c USING (requested_id) WHERE rn = 1
