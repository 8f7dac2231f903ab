{scopes},
days AS (SELECT oc.*, CAST(d.day AS DATE) AS day FROM oc, generate_series(window_start, window_end, INTERVAL 1 DAY) d(day)
         WHERE CAST(d.day AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-20'),
sup AS (SELECT * FROM (SELECT days.*, row_number() OVER (PARTITION BY outlet_name, day ORDER BY scope_time DESC, run_id DESC) AS rk
                       FROM days) WHERE rk = 1),
b0 AS (SELECT t.*, s.scope_time, s.day FROM otyped t JOIN sup s USING (run_id, outlet_name, window_start, window_end)
       WHERE t.page <= greatest(s.n, 1) AND CAST(t.order_date AS DATE) = s.day),
batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scope_time DESC, page DESC, ordinal DESC) AS rk FROM b0)
          WHERE rk = 1),
st AS (SELECT h.id, h.outlet_name, CAST(h.order_date AS DATE) AS day, h.status, h.total_amount FROM stored_orders h
       WHERE EXISTS (SELECT 1 FROM sup WHERE sup.outlet_name = h.outlet_name AND sup.day = CAST(h.order_date AS DATE)))
SELECT coalesce(b.outlet_name, s.outlet_name) AS outlet_name, coalesce(b.day, s.day) AS business_day, coalesce(b.id, s.id) AS id,
  CASE WHEN s.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'removed'
       WHEN b.status IS DISTINCT FROM s.status OR b.total_amount IS DISTINCT FROM s.total_amount THEN 'changed' ELSE 'same' END AS change_kind
FROM batch b FULL JOIN st s ON b.id = s.id
