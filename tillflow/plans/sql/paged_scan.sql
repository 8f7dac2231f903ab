WITH p AS (SELECT DISTINCT * FROM order_pages),
u AS (SELECT *, CAST(json_extract(body, '$.meta.last_page') AS INTEGER) AS last_page,
        CAST(json_array_length(body, '$.data') AS INTEGER) AS records
      FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id, outlet_name, window_start, window_end, page
                                               ORDER BY fetched_at DESC, page_id DESC) AS rn FROM u) WHERE rn = 1),
s AS (SELECT *, CASE WHEN page = 1 THEN true ELSE
        lag(page) OVER w = page - 1 AND page <= lag(last_page) OVER w END AS step
      FROM b WINDOW w AS (PARTITION BY run_id, outlet_name, window_start, window_end ORDER BY page)),
r AS (SELECT *, min(CAST(coalesce(step, false) AS INTEGER)) OVER (PARTITION BY run_id, outlet_name, window_start, window_end
        ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS reached FROM s)
SELECT run_id, outlet_name, page, last_page, records FROM r WHERE reached = 1
