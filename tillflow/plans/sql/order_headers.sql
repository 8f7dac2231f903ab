WITH p AS (SELECT DISTINCT page_id, run_id, outlet_name, http_status, body FROM order_pages),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
r AS (SELECT page_id, run_id, outlet_name, d.value AS rec FROM u, json_each(u.body, '$.data') d),
f AS (SELECT page_id, run_id, outlet_name,
        json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.order_no') AS order_no,
        json_extract_string(rec, '$.order_date') AS order_date, json_extract_string(rec, '$.forder_date') AS forder_date,
        json_extract_string(rec, '$.currency_id') AS currency_id, json_extract_string(rec, '$.order_amount') AS order_amount,
        json_extract_string(rec, '$.forder_amount') AS forder_amount, json_extract_string(rec, '$.total_amount') AS total_amount,
        json_extract_string(rec, '$.ftotal_amount') AS ftotal_amount, json_extract_string(rec, '$.is_paid') AS is_paid,
        json_extract_string(rec, '$.payment_type_id') AS payment_type_id, json_extract_string(rec, '$.payment_type_name') AS payment_type_name,
        json_extract_string(rec, '$.status') AS status, json_extract_string(rec, '$.status_desc') AS status_desc,
        json_extract_string(rec, '$.modified_time') AS modified_time, json_extract_string(rec, '$.customer_name') AS customer_name,
        json_extract_string(rec, '$.customer_email') AS customer_email
      FROM r)
SELECT id, order_no,
  CASE WHEN regexp_full_match(order_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(order_date AS TIMESTAMP) END AS order_date,
  try_strptime(forder_date, '%d-%m-%Y %H:%M') AS forder_date,
  currency_id, try_cast(order_amount AS DECIMAL(20,2)) AS order_amount,
  CASE WHEN regexp_full_match(regexp_replace(forder_amount, '^IDR ', ''), '-?(\d{1,3}(\.\d{3})+|\d+)') THEN try_cast(replace(regexp_replace(forder_amount, '^IDR ', ''), '.', '') AS DECIMAL(20,2))
       WHEN regexp_full_match(regexp_replace(forder_amount, '^IDR ', ''), '-?\d+\.\d{1,2}') THEN try_cast(regexp_replace(forder_amount, '^IDR ', '') AS DECIMAL(20,2)) END AS forder_amount,
  try_cast(total_amount AS DECIMAL(20,2)) AS total_amount,
  CASE WHEN regexp_full_match(regexp_replace(ftotal_amount, '^IDR ', ''), '-?(\d{1,3}(\.\d{3})+|\d+)') THEN try_cast(replace(regexp_replace(ftotal_amount, '^IDR ', ''), '.', '') AS DECIMAL(20,2))
       WHEN regexp_full_match(regexp_replace(ftotal_amount, '^IDR ', ''), '-?\d+\.\d{1,2}') THEN try_cast(regexp_replace(ftotal_amount, '^IDR ', '') AS DECIMAL(20,2)) END AS ftotal_amount,
  CASE WHEN is_paid IN ('true', 'True', '1') THEN '1' WHEN is_paid IN ('false', 'False', '0') THEN '0' ELSE is_paid END AS is_paid,
  payment_type_id, payment_type_name, status, status_desc,
  CASE WHEN regexp_full_match(modified_time, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN try_cast(modified_time AS TIMESTAMP) END AS modified_time,
  customer_name, customer_email, outlet_name, run_id, page_id
FROM f
