SELECT DISTINCT id FROM stored_orders WHERE outlet_name = (SELECT outlet_name FROM outlets ORDER BY outlet_id LIMIT 1)
