{scopes},
o AS (SELECT outlet_name FROM outlets ORDER BY outlet_id LIMIT 1),
r AS (SELECT run_id, window_start, window_end FROM op WHERE outlet_name = (SELECT outlet_name FROM o) AND run_kind = 'backfill'
      ORDER BY run_id DESC, window_start DESC, window_end DESC LIMIT 1),
sc AS (SELECT oc.* FROM oc JOIN r USING (run_id) WHERE oc.outlet_name = (SELECT outlet_name FROM o)),
b0 AS (SELECT t.*, s.scope_time FROM otyped t JOIN sc s USING (run_id, outlet_name, window_start, window_end)
       WHERE t.page <= greatest(s.n, 1)),
batch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY scope_time DESC, page DESC, ordinal DESC) AS rk FROM b0)
          WHERE rk = 1),
applies AS (SELECT count(*) > 0 AS yes FROM sc)
SELECT id, order_date, status, outlet_name, timestamp FROM stored_orders h
WHERE NOT (SELECT yes FROM applies)
   OR (NOT coalesce(h.outlet_name = (SELECT outlet_name FROM o)
                    AND CAST(h.order_date AS DATE) BETWEEN (SELECT window_start FROM r) AND (SELECT window_end FROM r), false)
       AND h.id NOT IN (SELECT id FROM batch WHERE id IS NOT NULL))
UNION ALL
SELECT id, order_date, status, outlet_name, CAST(strptime(CAST(run_id // 10 AS VARCHAR), '%Y%m%d') AS TIMESTAMP) FROM batch
