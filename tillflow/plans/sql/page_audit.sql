WITH allp AS (
  SELECT DISTINCT page_id, 'close_order' AS entity, outlet_name, run_id, page, http_status, body FROM order_pages
  UNION ALL
  SELECT page_id, entity, outlet_name, run_id, page, http_status, body FROM catalog_pages)
SELECT page_id, entity, outlet_name, run_id, page, http_status, json_valid(body) AS valid,
  CASE WHEN json_valid(body) AND json_type(body, '$.data') = 'ARRAY' THEN CAST(json_array_length(body, '$.data') AS INTEGER) END AS records,
  CASE WHEN json_valid(body) THEN list_sort(json_keys(body)) ELSE CAST([] AS VARCHAR[]) END AS keys,
  CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.meta.last_page') AS INTEGER) END AS last_page
FROM allp
