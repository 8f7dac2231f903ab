{scopes},
days AS (SELECT oc.*, CAST(d.day AS DATE) AS day FROM oc, generate_series(window_start, window_end, INTERVAL 1 DAY) d(day)
         WHERE CAST(d.day AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-11'),
sup AS (SELECT * FROM (SELECT days.*, row_number() OVER (PARTITION BY outlet_name, day ORDER BY scope_time DESC, run_id DESC) AS rk
                       FROM days) WHERE rk = 1),
b0 AS (SELECT t.*, s.scope_time, s.day FROM otyped t JOIN sup s USING (run_id, outlet_name, window_start, window_end)
       WHERE t.page <= greatest(s.n, 1) AND CAST(t.order_date AS DATE) = s.day),
batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scope_time DESC, page DESC, ordinal DESC) AS rk FROM b0)
          WHERE rk = 1)
SELECT id, order_no, order_date, currency_id, order_amount, total_amount, ftotal_amount, is_paid, payment_type_name, status,
  modified_time, customer_name, timestamp, outlet_name
FROM stored_orders h
WHERE NOT EXISTS (SELECT 1 FROM sup WHERE sup.outlet_name = h.outlet_name AND sup.day = CAST(h.order_date AS DATE))
  AND h.id NOT IN (SELECT id FROM batch WHERE id IS NOT NULL)
UNION ALL
SELECT id, order_no, order_date, currency_id, order_amount, total_amount, ftotal_amount, is_paid, payment_type_name, status,
  modified_time, customer_name, CAST(strptime(CAST(run_id // 10 AS VARCHAR), '%Y%m%d') AS TIMESTAMP), outlet_name
FROM batch
