-- shared: complete catalog scopes, the newest per outlet and entity, and the page copies they read
WITH cp AS (SELECT *, http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS ok,
              CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.meta.last_page') AS INTEGER) END AS last_page
            FROM catalog_pages),
cs AS (SELECT run_id, outlet_name, entity, window_start, window_end,
         min(last_page) FILTER (WHERE ok AND page = 1) AS n, max(last_page) FILTER (WHERE ok AND page = 1) AS n2,
         max(fetched_at) FILTER (WHERE ok) AS scope_time
       FROM cp GROUP BY ALL),
cc AS (SELECT cs.* FROM cs WHERE n IS NOT NULL AND n = n2
         AND (SELECT count(DISTINCT page) FROM cp WHERE cp.ok AND cp.run_id = cs.run_id AND cp.outlet_name = cs.outlet_name
              AND cp.entity = cs.entity AND cp.window_start IS NOT DISTINCT FROM cs.window_start
              AND cp.window_end IS NOT DISTINCT FROM cs.window_end AND cp.page BETWEEN 1 AND greatest(cs.n, 1)) = greatest(n, 1)
         AND NOT EXISTS (SELECT 1 FROM cp WHERE cp.ok AND cp.run_id = cs.run_id AND cp.outlet_name = cs.outlet_name
              AND cp.entity = cs.entity AND cp.window_start IS NOT DISTINCT FROM cs.window_start
              AND cp.window_end IS NOT DISTINCT FROM cs.window_end AND cp.last_page <> cs.n)),
newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY outlet_name, entity ORDER BY scope_time DESC, run_id DESC) AS rn FROM cc) WHERE rn = 1),
copies AS (SELECT * FROM (SELECT cp.*, row_number() OVER (PARTITION BY run_id, outlet_name, entity, window_start, window_end, page
                                                      ORDER BY fetched_at DESC, page_id DESC) AS rn FROM cp WHERE ok) WHERE rn = 1),
snap AS (SELECT c.run_id, c.outlet_name, c.entity, c.page, e.key AS ordinal, e.value AS rec
         FROM copies c JOIN newest n ON c.run_id = n.run_id AND c.outlet_name = n.outlet_name AND c.entity = n.entity
           AND c.window_start IS NOT DISTINCT FROM n.window_start AND c.window_end IS NOT DISTINCT FROM n.window_end
           AND c.page <= greatest(n.n, 1),
         json_each(c.body, '$.data') e)
