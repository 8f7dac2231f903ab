SELECT * FROM stored_orders WHERE CAST(order_date AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-11'
