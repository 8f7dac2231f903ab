{catalog}
SELECT outlet_name, try_cast(json_extract_string(rec, '$.id') AS BIGINT) AS id, json_extract_string(rec, '$.name') AS name,
  json_extract_string(rec, '$.email') AS email, json_extract_string(rec, '$.role') AS role,
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.created_at'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_cast(json_extract_string(rec, '$.created_at') AS TIMESTAMP) END AS created_at,
  CASE WHEN json_extract_string(rec, '$.is_active') IN ('1', 'true', 'True') THEN true
       WHEN json_extract_string(rec, '$.is_active') IN ('0', 'false', 'False') THEN false END AS is_active
FROM snap WHERE entity = 'staff'
