-- shared: complete order extracts, the page copies they read and their typed header records
WITH op AS (SELECT DISTINCT * FROM order_pages),
oq AS (SELECT *, http_status = 200 AND json_valid(body) AND coalesce(json_type(body, '$.data') = 'ARRAY', false) AS ok,
         CASE WHEN json_valid(body) THEN CAST(json_extract(body, '$.meta.last_page') AS INTEGER) END AS last_page FROM op),
os AS (SELECT run_id, outlet_name, window_start, window_end, min(run_kind) AS run_kind,
         min(last_page) FILTER (WHERE ok AND page = 1) AS n, max(last_page) FILTER (WHERE ok AND page = 1) AS n2,
         max(fetched_at) FILTER (WHERE ok) AS scope_time
       FROM oq GROUP BY run_id, outlet_name, window_start, window_end),
oc AS (SELECT os.* FROM os WHERE n IS NOT NULL AND n = n2
         AND (SELECT count(DISTINCT page) FROM oq WHERE oq.ok AND oq.run_id = os.run_id AND oq.outlet_name = os.outlet_name
              AND oq.window_start = os.window_start AND oq.window_end = os.window_end
              AND oq.page BETWEEN 1 AND greatest(os.n, 1)) = greatest(n, 1)
         AND NOT EXISTS (SELECT 1 FROM oq WHERE oq.ok AND oq.run_id = os.run_id AND oq.outlet_name = os.outlet_name
              AND oq.window_start = os.window_start AND oq.window_end = os.window_end AND oq.last_page <> os.n)),
ocopies AS (SELECT * FROM (SELECT oq.*, row_number() OVER (PARTITION BY run_id, outlet_name, window_start, window_end, page
                                                        ORDER BY fetched_at DESC, page_id DESC) AS rn FROM oq WHERE ok) WHERE rn = 1),
orecs AS (SELECT c.run_id, c.outlet_name, c.window_start, c.window_end, c.page, CAST(e.key AS INTEGER) AS ordinal, e.value AS rec
          FROM ocopies c, json_each(c.body, '$.data') e),
otyped AS (
  SELECT run_id, outlet_name, window_start, window_end, page, ordinal,
    json_extract_string(rec, '$.id') AS id, json_extract_string(rec, '$.order_no') AS order_no,
    CASE WHEN regexp_full_match(json_extract_string(rec, '$.order_date'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_cast(json_extract_string(rec, '$.order_date') AS TIMESTAMP) END AS order_date,
    json_extract_string(rec, '$.currency_id') AS currency_id,
    try_cast(json_extract_string(rec, '$.order_amount') AS DECIMAL(20,2)) AS order_amount,
    try_cast(json_extract_string(rec, '$.total_amount') AS DECIMAL(20,2)) AS total_amount,
    CASE WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.ftotal_amount'), '^IDR ', ''), '-?(\d{1,3}(\.\d{3})+|\d+)')
         THEN try_cast(replace(regexp_replace(json_extract_string(rec, '$.ftotal_amount'), '^IDR ', ''), '.', '') AS DECIMAL(20,2))
         WHEN regexp_full_match(regexp_replace(json_extract_string(rec, '$.ftotal_amount'), '^IDR ', ''), '-?\d+\.\d{1,2}')
         THEN try_cast(regexp_replace(json_extract_string(rec, '$.ftotal_amount'), '^IDR ', '') AS DECIMAL(20,2)) END AS ftotal_amount,
    CASE WHEN json_extract_string(rec, '$.is_paid') IN ('true', 'True', '1') THEN '1'
         WHEN json_extract_string(rec, '$.is_paid') IN ('false', 'False', '0') THEN '0'
         ELSE json_extract_string(rec, '$.is_paid') END AS is_paid,
    json_extract_string(rec, '$.payment_type_name') AS payment_type_name, json_extract_string(rec, '$.status') AS status,
    CASE WHEN regexp_full_match(json_extract_string(rec, '$.modified_time'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
         THEN try_cast(json_extract_string(rec, '$.modified_time') AS TIMESTAMP) END AS modified_time,
    json_extract_string(rec, '$.customer_name') AS customer_name
  FROM orecs)
