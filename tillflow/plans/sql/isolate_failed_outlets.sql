WITH p AS (SELECT DISTINCT * FROM order_pages),
q AS (SELECT *, http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS ok,
        CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.meta.last_page') AS INTEGER) END AS last_page FROM p),
first AS (SELECT run_id, outlet_name, window_start, window_end, last_page,
            row_number() OVER (PARTITION BY run_id, outlet_name, window_start, window_end ORDER BY fetched_at DESC, page_id DESC) AS rn
          FROM q WHERE ok AND page = 1),
pp AS (SELECT run_id, outlet_name, window_start, window_end, page, max(CAST(ok AS INTEGER)) AS page_ok FROM q GROUP BY ALL),
agg AS (SELECT run_id, outlet_name, window_start, window_end, CAST(sum(page_ok) AS INTEGER) AS pages_ok,
          CAST(sum(1 - page_ok) AS INTEGER) AS failed_pages FROM pp GROUP BY ALL),
d AS (SELECT DISTINCT * FROM order_docs),
dd AS (SELECT run_id, outlet_name, requested_id, max(CAST(http_status = 200 AND json_valid(body) AS INTEGER)) AS u FROM d GROUP BY ALL),
df AS (SELECT run_id, outlet_name, CAST(sum(1 - u) AS INTEGER) AS docs_failed FROM dd GROUP BY ALL),
s AS (SELECT DISTINCT run_id, outlet_name, window_start, window_end FROM q)
SELECT s.run_id, s.outlet_name, s.window_start, s.window_end, f.last_page AS pages_expected, a.pages_ok, a.failed_pages,
  coalesce(df.docs_failed, 0) AS docs_failed,
  coalesce(f.last_page IS NOT NULL AND a.pages_ok = f.last_page AND coalesce(df.docs_failed, 0) = 0
    AND NOT EXISTS (SELECT 1 FROM q WHERE q.ok AND q.run_id = s.run_id AND q.outlet_name = s.outlet_name
                    AND q.window_start = s.window_start AND q.window_end = s.window_end AND q.last_page <> f.last_page), false) AS ok
FROM s LEFT JOIN (SELECT * FROM first WHERE rn = 1) f USING (run_id, outlet_name, window_start, window_end)
LEFT JOIN agg a USING (run_id, outlet_name, window_start, window_end)
LEFT JOIN df USING (run_id, outlet_name)
