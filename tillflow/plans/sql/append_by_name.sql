WITH p AS (SELECT DISTINCT page_id, run_id, outlet_name, http_status, body FROM order_pages
           WHERE window_start >= DATE '2024-09-09' AND window_end <= DATE '2024-09-15'),
u AS (SELECT * FROM p WHERE http_status = 200 AND json_valid(body) AND json_type(body, '$.data') = 'ARRAY'),
r AS (SELECT outlet_name, e.value AS rec FROM u, json_each(u.body, '$.data') e),
unknown AS (SELECT count(*) AS n FROM r, json_each(r.rec) k
            WHERE k.key NOT IN ('id', 'order_no', 'reseller_order_id', 'provider_order_id', 'order_date', 'payment_due_date',
              'forder_date', 'fpayment_due_date', 'customer_name', 'customer_email', 'shipping_to', 'currency_id', 'order_amount',
              'forder_amount', 'total_amount', 'ftotal_amount', 'is_paid', 'payment_mode_id2', 'payment_type_id', 'payment_type_name',
              'payment_ref', 'payment_from_bank', 'status', 'modified_time', 'status_desc', 'reseller_order_no',
              'reseller_total_amount', 'freseller_total_amount', 'provider_order_no', 'provider_total_amount',
              'fprovider_total_amount', 'customer_text', 'shipping_text', 'timestamp', 'outlet_name'))
SELECT id, order_no, order_date, total_amount, status, outlet_name FROM stored_orders
UNION ALL
SELECT json_extract_string(rec, '$.id'), json_extract_string(rec, '$.order_no'),
  CASE WHEN regexp_full_match(json_extract_string(rec, '$.order_date'), '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
       THEN try_cast(json_extract_string(rec, '$.order_date') AS TIMESTAMP) END,
  try_cast(json_extract_string(rec, '$.total_amount') AS DECIMAL(20,2)), json_extract_string(rec, '$.status'), outlet_name
FROM r WHERE (SELECT n FROM unknown) = 0
