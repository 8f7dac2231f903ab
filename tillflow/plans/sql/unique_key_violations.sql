WITH p AS (SELECT DISTINCT page_id, http_status, body FROM order_pages),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
r AS (SELECT json_extract_string(d.value, '$.id') AS id, json_extract_string(d.value, '$.order_no') AS order_no
      FROM u, json_each(u.body, '$.data') d),
h AS (SELECT id, order_no FROM stored_orders UNION ALL SELECT id, order_no FROM r),
k AS (SELECT 'close_order.id' AS check_name, id AS key_value FROM h
      UNION ALL SELECT 'close_order.order_no', order_no FROM h
      UNION ALL SELECT 'close_order_detail.id', CAST(id AS VARCHAR) FROM stored_order_details)
SELECT check_name, key_value, count(*) AS occurrences FROM k WHERE key_value IS NOT NULL
GROUP BY check_name, key_value HAVING count(*) > 1
