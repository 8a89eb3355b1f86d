-- Missing required raw values per column ('' counts in cast columns).
,
r AS (
  SELECT 'orders_raw' AS table_name, 'order_id' AS c, count_if(order_id IS NULL) AS a FROM orders_raw
  UNION ALL SELECT 'orders_raw', 'customer_id', count_if(customer_id IS NULL) FROM orders_raw
  UNION ALL SELECT 'orders_raw', 'order_status', count_if(order_status IS NULL) FROM orders_raw
  UNION ALL SELECT 'order_items_raw', 'order_id', count_if(order_id IS NULL) FROM order_items_raw
  UNION ALL SELECT 'order_items_raw', 'order_item_id', count_if(order_item_id IS NULL OR order_item_id = '') FROM order_items_raw
  UNION ALL SELECT 'payments_raw', 'order_id', count_if(order_id IS NULL) FROM payments_raw
  UNION ALL SELECT 'payments_raw', 'payment_sequential', count_if(payment_sequential IS NULL OR payment_sequential = '') FROM payments_raw
  UNION ALL SELECT 'payments_raw', 'payment_value', count_if(payment_value IS NULL OR payment_value = '') FROM payments_raw
  UNION ALL SELECT 'reviews_raw', 'review_id', count_if(review_id IS NULL) FROM reviews_raw
  UNION ALL SELECT 'customers_raw', 'customer_id', count_if(customer_id IS NULL) FROM customers_raw
  UNION ALL SELECT 'products_raw', 'product_id', count_if(product_id IS NULL) FROM products_raw
  UNION ALL SELECT 'sellers_raw', 'seller_id', count_if(seller_id IS NULL) FROM sellers_raw
  UNION ALL SELECT 'geolocation_raw', 'geolocation_zip_code_prefix', count_if(geolocation_zip_code_prefix IS NULL) FROM geolocation_raw
  UNION ALL SELECT 'geolocation_raw', 'geolocation_lat', count_if(geolocation_lat IS NULL OR geolocation_lat = '') FROM geolocation_raw
  UNION ALL SELECT 'geolocation_raw', 'geolocation_lng', count_if(geolocation_lng IS NULL OR geolocation_lng = '') FROM geolocation_raw
  UNION ALL SELECT 'category_translation_raw', 'product_category_name', count_if(product_category_name IS NULL) FROM category_translation_raw
)
SELECT 'not_null_' || c AS check_name, table_name, 'hard' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status, CAST(a AS DOUBLE) AS actual, 0.0 AS threshold,
       CAST(NULL AS VARCHAR) AS details
FROM r
