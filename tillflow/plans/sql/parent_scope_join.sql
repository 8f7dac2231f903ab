SELECT d.id, h.outlet_name, d.order_date
FROM stored_order_details d JOIN stored_orders h ON d.id = try_cast(h.id AS BIGINT)
WHERE h.outlet_name = (SELECT outlet_name FROM outlets ORDER BY outlet_id LIMIT 1)
