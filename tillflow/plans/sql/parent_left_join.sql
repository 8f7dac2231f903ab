SELECT d.id, h.outlet_name, h.id IS NOT NULL AS has_header
FROM stored_order_details d LEFT JOIN stored_orders h ON d.id = try_cast(h.id AS BIGINT)
