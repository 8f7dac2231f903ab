-- shared: newest usable catalog document per outlet, entity and requested id
WITH cdl AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY outlet_name, entity, requested_id ORDER BY fetched_at DESC, doc_id DESC) AS rn
                          FROM catalog_docs WHERE http_status = 200 AND json_valid(body)) WHERE rn = 1)
