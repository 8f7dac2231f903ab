{pairs}
SELECT page_id, ordinal, field_name, value,
  CASE WHEN value IN ('true', 'True', '1') THEN '1' WHEN value IN ('false', 'False', '0') THEN '0' ELSE value END AS cleaned
FROM pairs WHERE field_name IN ('is_paid', 'is_out_stock')
