SELECT id, order_date FROM stored_order_details
WHERE NOT coalesce(order_date BETWEEN DATE '2024-09-09' AND DATE '2024-09-11', false)
