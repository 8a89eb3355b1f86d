-- Rows and latest ingest time of every raw table.
SELECT 'orders_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM orders_raw
UNION ALL
SELECT 'order_items_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM order_items_raw
UNION ALL
SELECT 'customers_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM customers_raw
UNION ALL
SELECT 'payments_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM payments_raw
UNION ALL
SELECT 'reviews_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM reviews_raw
UNION ALL
SELECT 'products_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM products_raw
UNION ALL
SELECT 'sellers_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM sellers_raw
UNION ALL
SELECT 'geolocation_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM geolocation_raw
UNION ALL
SELECT 'category_translation_raw' AS table_name, count(*) AS row_count, max(_ingested_at) AT TIME ZONE 'UTC' AS latest_ingested_at FROM category_translation_raw
