{legacy}
SELECT id, sales_order_id, product_id, qty, price, amount, famount, fprice, note, modified_time, products, order_date, outlet_name
FROM lines
WHERE header_id IS NOT NULL
