WITH p AS (SELECT DISTINCT page_id, run_id, outlet_name, http_status, body FROM order_pages),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
r AS (SELECT outlet_name AS page_outlet, d.value AS rec FROM u, json_each(u.body, '$.data') d)
SELECT {close_order_columns} FROM r
