SELECT DISTINCT page_id, fetched_at, CAST(fetched_at + INTERVAL 7 HOUR AS DATE) AS business_date FROM order_pages
