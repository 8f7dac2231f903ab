{latest},
names AS (SELECT unnest(['addon_price', 'amount', 'cost_amount', 'cost_price', 'discount', 'fdiscount', 'fprice',
                         'famount', 'loyalty_points', 'total_loyalty_points', 'qty', 'price']) AS field_name)
SELECT doc_id, ordinal, field_name,
  CASE WHEN trim(json_extract_string(item, '$."' || field_name || '"')) <> '' THEN json_extract_string(item, '$."' || field_name || '"') END AS cleaned
FROM items, names
