WITH p AS (SELECT DISTINCT page_id, run_id, outlet_name, http_status, body, window_start, window_end FROM order_pages
           WHERE window_start >= DATE '2024-09-09' AND window_end <= DATE '2024-09-15'),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
r AS (SELECT page_id, outlet_name, run_id, json_extract_string(d.value, '$.id') AS id,
             json_extract_string(d.value, '$.order_date') AS od FROM u, json_each(u.body, '$.data') d)
SELECT page_id, outlet_name, run_id, id,
  CASE WHEN regexp_full_match(od, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(od AS TIMESTAMP) END AS order_date
FROM r WHERE try_cast(substr(od, 1, 10) AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-15'
