{catalog},
allsnap AS (SELECT c.run_id, c.outlet_name, e.value AS rec
            FROM copies c JOIN cc ON c.run_id = cc.run_id AND c.outlet_name = cc.outlet_name AND c.entity = cc.entity
              AND c.window_start IS NOT DISTINCT FROM cc.window_start AND c.window_end IS NOT DISTINCT FROM cc.window_end
              AND c.page <= greatest(cc.n, 1), json_each(c.body, '$.data') e
            WHERE c.entity = 'products'),
prices AS (SELECT outlet_name, run_id, try_cast(json_extract_string(rec, '$.id') AS INTEGER) AS id,
             max(try_cast(json_extract_string(rec, '$.sell_price') AS DECIMAL(18,2))) AS price FROM allsnap GROUP BY ALL),
runs AS (SELECT DISTINCT outlet_name, run_id FROM prices),
pairs AS (SELECT * FROM (SELECT outlet_name, run_id AS new_run, lag(run_id) OVER (PARTITION BY outlet_name ORDER BY run_id) AS old_run FROM runs)
          WHERE old_run IS NOT NULL),
o AS (SELECT p.outlet_name, p.old_run, p.new_run, x.id, x.price FROM pairs p JOIN prices x ON x.outlet_name = p.outlet_name AND x.run_id = p.old_run),
n AS (SELECT p.outlet_name, p.old_run, p.new_run, x.id, x.price FROM pairs p JOIN prices x ON x.outlet_name = p.outlet_name AND x.run_id = p.new_run)
SELECT coalesce(o.outlet_name, n.outlet_name) AS outlet_name, coalesce(o.id, n.id) AS id, coalesce(o.old_run, n.old_run) AS old_run,
  coalesce(o.new_run, n.new_run) AS new_run, o.price AS old_price, n.price AS new_price
FROM o FULL JOIN n ON o.outlet_name = n.outlet_name AND o.old_run = n.old_run AND o.new_run = n.new_run AND o.id = n.id
WHERE o.price IS DISTINCT FROM n.price
