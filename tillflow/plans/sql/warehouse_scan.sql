SELECT 'stored_orders' AS table_name, 'rows' AS check_name, count(*) AS value FROM stored_orders
UNION ALL SELECT 'stored_orders', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM stored_orders
UNION ALL SELECT 'stored_orders', 'dup_id', (SELECT count(*) FROM (SELECT id FROM stored_orders GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'stored_orders', 'dup_order_no', (SELECT count(*) FROM (SELECT order_no FROM stored_orders GROUP BY order_no HAVING count(*) > 1))
UNION ALL SELECT 'stored_orders', 'placeholder_time', count(*) FILTER (WHERE modified_time = TIMESTAMP '1999-01-01 12:00:00') FROM stored_orders
UNION ALL SELECT 'stored_order_details', 'rows', count(*) FROM stored_order_details
UNION ALL SELECT 'stored_order_details', 'null_key', count(*) FILTER (WHERE id IS NULL) FROM stored_order_details
UNION ALL SELECT 'stored_order_details', 'dup_id', (SELECT count(*) FROM (SELECT id FROM stored_order_details GROUP BY id HAVING count(*) > 1))
UNION ALL SELECT 'stored_order_details', 'placeholder_time', count(*) FILTER (WHERE modified_time = TIMESTAMP '1999-01-01 12:00:00') FROM stored_order_details
