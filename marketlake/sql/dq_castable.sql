-- Raw values that do not parse as their conformed type, plus blanks in required cast columns.
,
r AS (
  SELECT 'orders_raw' AS table_name, 'order_purchase_timestamp' AS c, count_if((order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND (CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END) IS NULL)) AS a FROM orders_raw
  UNION ALL SELECT 'orders_raw' AS table_name, 'order_approved_at' AS c, count_if((order_approved_at IS NOT NULL AND order_approved_at <> '' AND (CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d') END) IS NULL)) AS a FROM orders_raw
  UNION ALL SELECT 'orders_raw' AS table_name, 'order_delivered_carrier_date' AS c, count_if((order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND (CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d') END) IS NULL)) AS a FROM orders_raw
  UNION ALL SELECT 'orders_raw' AS table_name, 'order_delivered_customer_date' AS c, count_if((order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND (CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d') END) IS NULL)) AS a FROM orders_raw
  UNION ALL SELECT 'orders_raw' AS table_name, 'order_estimated_delivery_date' AS c, count_if((order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND (CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d') END) IS NULL)) AS a FROM orders_raw
  UNION ALL SELECT 'order_items_raw' AS table_name, 'order_item_id' AS c, count_if(((order_item_id IS NOT NULL AND order_item_id <> '' AND (CASE WHEN regexp_full_match(order_item_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(order_item_id) AS INTEGER) END) IS NULL) OR order_item_id IS NULL OR order_item_id = '')) AS a FROM order_items_raw
  UNION ALL SELECT 'order_items_raw' AS table_name, 'shipping_limit_date' AS c, count_if((shipping_limit_date IS NOT NULL AND shipping_limit_date <> '' AND (CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d') END) IS NULL)) AS a FROM order_items_raw
  UNION ALL SELECT 'order_items_raw' AS table_name, 'price' AS c, count_if((price IS NOT NULL AND price <> '' AND (CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(price) AS DECIMAL(18,2)) END) IS NULL)) AS a FROM order_items_raw
  UNION ALL SELECT 'order_items_raw' AS table_name, 'freight_value' AS c, count_if((freight_value IS NOT NULL AND freight_value <> '' AND (CASE WHEN regexp_full_match(freight_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(freight_value) AS DECIMAL(18,2)) END) IS NULL)) AS a FROM order_items_raw
  UNION ALL SELECT 'payments_raw' AS table_name, 'payment_sequential' AS c, count_if(((payment_sequential IS NOT NULL AND payment_sequential <> '' AND (CASE WHEN regexp_full_match(payment_sequential, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(payment_sequential) AS INTEGER) END) IS NULL) OR payment_sequential IS NULL OR payment_sequential = '')) AS a FROM payments_raw
  UNION ALL SELECT 'payments_raw' AS table_name, 'payment_installments' AS c, count_if((payment_installments IS NOT NULL AND payment_installments <> '' AND (CASE WHEN regexp_full_match(payment_installments, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(payment_installments) AS INTEGER) END) IS NULL)) AS a FROM payments_raw
  UNION ALL SELECT 'payments_raw' AS table_name, 'payment_value' AS c, count_if(((payment_value IS NOT NULL AND payment_value <> '' AND (CASE WHEN regexp_full_match(payment_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(payment_value) AS DECIMAL(18,2)) END) IS NULL) OR payment_value IS NULL OR payment_value = '')) AS a FROM payments_raw
  UNION ALL SELECT 'reviews_raw' AS table_name, 'review_score' AS c, count_if((review_score IS NOT NULL AND review_score <> '' AND (CASE WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(review_score) AS INTEGER) END) IS NULL)) AS a FROM reviews_raw
  UNION ALL SELECT 'reviews_raw' AS table_name, 'review_creation_date' AS c, count_if((review_creation_date IS NOT NULL AND review_creation_date <> '' AND (CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d') END) IS NULL)) AS a FROM reviews_raw
  UNION ALL SELECT 'reviews_raw' AS table_name, 'review_answer_timestamp' AS c, count_if((review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '' AND (CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d') END) IS NULL)) AS a FROM reviews_raw
  UNION ALL SELECT 'products_raw' AS table_name, 'product_name_lenght' AS c, count_if((product_name_lenght IS NOT NULL AND product_name_lenght <> '' AND (CASE WHEN regexp_full_match(product_name_lenght, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_name_lenght) AS INTEGER) END) IS NULL)) AS a FROM products_raw
  UNION ALL SELECT 'products_raw' AS table_name, 'product_description_lenght' AS c, count_if((product_description_lenght IS NOT NULL AND product_description_lenght <> '' AND (CASE WHEN regexp_full_match(product_description_lenght, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_description_lenght) AS INTEGER) END) IS NULL)) AS a FROM products_raw
  UNION ALL SELECT 'products_raw' AS table_name, 'product_photos_qty' AS c, count_if((product_photos_qty IS NOT NULL AND product_photos_qty <> '' AND (CASE WHEN regexp_full_match(product_photos_qty, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_photos_qty) AS INTEGER) END) IS NULL)) AS a FROM products_raw
  UNION ALL SELECT 'products_raw' AS table_name, 'product_weight_g' AS c, count_if((product_weight_g IS NOT NULL AND product_weight_g <> '' AND (CASE WHEN regexp_full_match(product_weight_g, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_weight_g) AS INTEGER) END) IS NULL)) AS a FROM products_raw
  UNION ALL SELECT 'products_raw' AS table_name, 'product_length_cm' AS c, count_if((product_length_cm IS NOT NULL AND product_length_cm <> '' AND (CASE WHEN regexp_full_match(product_length_cm, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_length_cm) AS INTEGER) END) IS NULL)) AS a FROM products_raw
  UNION ALL SELECT 'products_raw' AS table_name, 'product_height_cm' AS c, count_if((product_height_cm IS NOT NULL AND product_height_cm <> '' AND (CASE WHEN regexp_full_match(product_height_cm, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_height_cm) AS INTEGER) END) IS NULL)) AS a FROM products_raw
  UNION ALL SELECT 'products_raw' AS table_name, 'product_width_cm' AS c, count_if((product_width_cm IS NOT NULL AND product_width_cm <> '' AND (CASE WHEN regexp_full_match(product_width_cm, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_width_cm) AS INTEGER) END) IS NULL)) AS a FROM products_raw
  UNION ALL SELECT 'geolocation_raw' AS table_name, 'geolocation_lat' AS c, count_if(((geolocation_lat IS NOT NULL AND geolocation_lat <> '' AND (CASE WHEN regexp_full_match(geolocation_lat, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(geolocation_lat) AS DECIMAL(10,6)) END) IS NULL) OR geolocation_lat IS NULL OR geolocation_lat = '')) AS a FROM geolocation_raw
  UNION ALL SELECT 'geolocation_raw' AS table_name, 'geolocation_lng' AS c, count_if(((geolocation_lng IS NOT NULL AND geolocation_lng <> '' AND (CASE WHEN regexp_full_match(geolocation_lng, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(geolocation_lng) AS DECIMAL(10,6)) END) IS NULL) OR geolocation_lng IS NULL OR geolocation_lng = '')) AS a FROM geolocation_raw
)
SELECT 'castable_' || c AS check_name, table_name, 'hard' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status, CAST(a AS DOUBLE) AS actual, 0.0 AS threshold,
       CAST(NULL AS VARCHAR) AS details
FROM r
