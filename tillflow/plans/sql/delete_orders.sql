SELECT id, order_date, outlet_name FROM stored_orders
WHERE NOT coalesce(CAST(order_date AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-11', false)
