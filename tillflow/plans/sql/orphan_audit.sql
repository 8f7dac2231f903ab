{legacy}
SELECT 'detail_without_header' AS relation, count(DISTINCT CAST(d.id AS VARCHAR)) AS orphans FROM stored_order_details d
WHERE NOT EXISTS (SELECT 1 FROM stored_orders h WHERE h.id = CAST(d.id AS VARCHAR))
UNION ALL
SELECT 'header_without_detail', count(DISTINCT h.id) FROM stored_orders h
WHERE NOT EXISTS (SELECT 1 FROM stored_order_details d WHERE CAST(d.id AS VARCHAR) = h.id)
UNION ALL
SELECT 'line_without_header', count(DISTINCT l.id) FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM stored_orders h WHERE h.id = l.sales_order_id)
