WITH d AS (SELECT DISTINCT doc_id, http_status, body FROM order_docs)
SELECT doc_id,
  CASE WHEN json_type(body, '$.data.order_no') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(body, '$.data.order_no') END AS order_no,
  CASE WHEN json_type(body, '$.data.customer_name') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(body, '$.data.customer_name') END AS customer_name,
  CASE WHEN json_type(body, '$.data.total_amount') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(body, '$.data.total_amount') END AS total_amount,
  CASE WHEN json_type(body, '$.data.serve_bys') NOT IN ('OBJECT', 'ARRAY', 'NULL') THEN json_extract_string(body, '$.data.serve_bys') END AS serve_bys
FROM d WHERE http_status = 200 AND json_valid(body)
