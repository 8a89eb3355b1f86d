-- Quarantined raw rows by table, load date and reason.
, q AS (
  SELECT 'orders_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM orders_chk WHERE reasons <> ''
UNION ALL
  SELECT 'order_items_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM order_items_chk WHERE reasons <> ''
UNION ALL
  SELECT 'customers_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM customers_chk WHERE reasons <> ''
UNION ALL
  SELECT 'payments_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM payments_chk WHERE reasons <> ''
UNION ALL
  SELECT 'reviews_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM reviews_chk WHERE reasons <> ''
UNION ALL
  SELECT 'products_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM products_chk WHERE reasons <> ''
UNION ALL
  SELECT 'sellers_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM sellers_chk WHERE reasons <> ''
UNION ALL
  SELECT 'geolocation_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM geolocation_chk WHERE reasons <> ''
UNION ALL
  SELECT 'category_translation_raw' AS src_table, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc, reasons AS reason FROM category_translation_chk WHERE reasons <> ''
)
SELECT src_table, ds_utc, reason, count(*) AS rows FROM q GROUP BY ALL
