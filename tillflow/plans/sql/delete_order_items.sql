{legacy}
SELECT id, sales_order_id FROM lines l
WHERE NOT EXISTS (SELECT 1 FROM stored_orders h WHERE h.id = l.sales_order_id
                  AND CAST(h.order_date AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-11')
