WITH p AS (SELECT DISTINCT * FROM order_pages),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
r AS (SELECT json_extract_string(e.value, '$.id') AS id, outlet_name, run_id, run_kind, window_start, window_end, fetched_at,
        CASE WHEN regexp_full_match(json_extract_string(e.value, '$.order_date'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
             THEN try_cast(json_extract_string(e.value, '$.order_date') AS TIMESTAMP) END AS ts
      FROM u, json_each(u.body, '$.data') e),
f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, run_id) AS rn,
        bool_or(run_kind = 'daily' AND window_start = CAST(ts AS DATE) AND window_end = CAST(ts AS DATE)) OVER (PARTITION BY id) AS in_daily
      FROM r)
SELECT id, outlet_name, CAST(ts AS DATE) AS business_day, run_id AS first_run, NOT coalesce(in_daily, false) AS late,
  CAST(hour(ts) AS INTEGER) AS order_hour
FROM f WHERE rn = 1
