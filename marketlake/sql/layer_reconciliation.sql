-- Raw and conformed row and key counts per entity.
SELECT 'orders' AS entity, (SELECT count(*) FROM orders_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM orders_raw WHERE order_id IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM orders_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM orders_c)) AS ods_distinct_keys
UNION ALL
SELECT 'order_items' AS entity, (SELECT count(*) FROM order_items_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items_raw WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM order_items_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items_c)) AS ods_distinct_keys
UNION ALL
SELECT 'customers' AS entity, (SELECT count(*) FROM customers_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM customers_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers_c)) AS ods_distinct_keys
UNION ALL
SELECT 'payments' AS entity, (SELECT count(*) FROM payments_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments_raw WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM payments_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments_c)) AS ods_distinct_keys
UNION ALL
SELECT 'reviews' AS entity, (SELECT count(*) FROM reviews_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT review_id FROM reviews_raw WHERE review_id IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM reviews_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT review_id FROM reviews_c)) AS ods_distinct_keys
UNION ALL
SELECT 'products' AS entity, (SELECT count(*) FROM products_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products_raw WHERE product_id IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM products_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products_c)) AS ods_distinct_keys
UNION ALL
SELECT 'sellers' AS entity, (SELECT count(*) FROM sellers_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers_raw WHERE seller_id IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM sellers_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers_c)) AS ods_distinct_keys
UNION ALL
SELECT 'geolocation' AS entity, (SELECT count(*) FROM geolocation_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation_raw WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM geolocation_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT zip_code_prefix, lat, lng FROM geolocation_c)) AS ods_distinct_keys
UNION ALL
SELECT 'category_translation' AS entity, (SELECT count(*) FROM category_translation_raw) AS raw_rows, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation_raw WHERE product_category_name IS NOT NULL)) AS raw_distinct_keys, (SELECT count(*) FROM category_translation_c) AS ods_rows, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation_c)) AS ods_distinct_keys
