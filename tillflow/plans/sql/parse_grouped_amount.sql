{latest},
names AS (SELECT unnest(['fprice', 'famount', 'fdiscount']) AS field_name),
v AS (SELECT doc_id, ordinal, field_name, trim(json_extract_string(item, '$."' || field_name || '"')) AS t FROM items, names)
SELECT doc_id, ordinal, field_name,
  CASE WHEN regexp_full_match(t, '-?(\d{1,3}(\.\d{3})+|\d+)(,\d+)?') THEN try_cast(replace(replace(t, '.', ''), ',', '.') AS DECIMAL(18,2)) END AS amount
FROM v
