-- All rows against distinct raw keys (NULL key parts excluded).
SELECT 'orders_raw' AS table_name, (SELECT count(*) FROM orders_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id FROM orders_raw WHERE order_id IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'order_items_raw' AS table_name, (SELECT count(*) FROM order_items_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id, order_item_id FROM order_items_raw WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'customers_raw' AS table_name, (SELECT count(*) FROM customers_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT customer_id FROM customers_raw WHERE customer_id IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'payments_raw' AS table_name, (SELECT count(*) FROM payments_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT order_id, payment_sequential FROM payments_raw WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'reviews_raw' AS table_name, (SELECT count(*) FROM reviews_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT review_id FROM reviews_raw WHERE review_id IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'products_raw' AS table_name, (SELECT count(*) FROM products_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT product_id FROM products_raw WHERE product_id IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'sellers_raw' AS table_name, (SELECT count(*) FROM sellers_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT seller_id FROM sellers_raw WHERE seller_id IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'geolocation_raw' AS table_name, (SELECT count(*) FROM geolocation_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT geolocation_zip_code_prefix, geolocation_lat, geolocation_lng FROM geolocation_raw WHERE geolocation_zip_code_prefix IS NOT NULL AND geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL)) AS distinct_keys
UNION ALL
SELECT 'category_translation_raw' AS table_name, (SELECT count(*) FROM category_translation_raw) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT product_category_name FROM category_translation_raw WHERE product_category_name IS NOT NULL)) AS distinct_keys
