SELECT d.id, EXISTS (
  SELECT 1 FROM stored_orders h WHERE try_cast(h.id AS BIGINT) = d.id
    AND h.outlet_name = (SELECT outlet_name FROM outlets ORDER BY outlet_id LIMIT 1)
    AND CAST(h.order_date AS DATE) BETWEEN DATE '2024-09-09' AND DATE '2024-09-11') AS matched
FROM stored_order_details d
