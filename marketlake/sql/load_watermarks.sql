-- Row counts and md5-based checksums per layer, entity and load date.
SELECT 'raw' AS layer, 'orders' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN customer_id IS NULL THEN '-' ELSE CAST(length(customer_id) AS VARCHAR) || ':' || customer_id END, CASE WHEN order_status IS NULL THEN '-' ELSE CAST(length(order_status) AS VARCHAR) || ':' || order_status END, CASE WHEN order_purchase_timestamp IS NULL THEN '-' ELSE CAST(length(order_purchase_timestamp) AS VARCHAR) || ':' || order_purchase_timestamp END, CASE WHEN order_approved_at IS NULL THEN '-' ELSE CAST(length(order_approved_at) AS VARCHAR) || ':' || order_approved_at END, CASE WHEN order_delivered_carrier_date IS NULL THEN '-' ELSE CAST(length(order_delivered_carrier_date) AS VARCHAR) || ':' || order_delivered_carrier_date END, CASE WHEN order_delivered_customer_date IS NULL THEN '-' ELSE CAST(length(order_delivered_customer_date) AS VARCHAR) || ':' || order_delivered_customer_date END, CASE WHEN order_estimated_delivery_date IS NULL THEN '-' ELSE CAST(length(order_estimated_delivery_date) AS VARCHAR) || ':' || order_estimated_delivery_date END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM orders_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'orders' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN customer_id IS NULL THEN '-' ELSE CAST(length(customer_id) AS VARCHAR) || ':' || customer_id END, CASE WHEN order_status IS NULL THEN '-' ELSE CAST(length(order_status) AS VARCHAR) || ':' || order_status END, CASE WHEN order_purchase_timestamp IS NULL THEN '-' ELSE CAST(length(order_purchase_timestamp) AS VARCHAR) || ':' || order_purchase_timestamp END, CASE WHEN order_approved_at IS NULL THEN '-' ELSE CAST(length(order_approved_at) AS VARCHAR) || ':' || order_approved_at END, CASE WHEN order_delivered_carrier_date IS NULL THEN '-' ELSE CAST(length(order_delivered_carrier_date) AS VARCHAR) || ':' || order_delivered_carrier_date END, CASE WHEN order_delivered_customer_date IS NULL THEN '-' ELSE CAST(length(order_delivered_customer_date) AS VARCHAR) || ':' || order_delivered_customer_date END, CASE WHEN order_estimated_delivery_date IS NULL THEN '-' ELSE CAST(length(order_estimated_delivery_date) AS VARCHAR) || ':' || order_estimated_delivery_date END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM orders_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'order_items' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN order_item_id IS NULL THEN '-' ELSE CAST(length(order_item_id) AS VARCHAR) || ':' || order_item_id END, CASE WHEN product_id IS NULL THEN '-' ELSE CAST(length(product_id) AS VARCHAR) || ':' || product_id END, CASE WHEN seller_id IS NULL THEN '-' ELSE CAST(length(seller_id) AS VARCHAR) || ':' || seller_id END, CASE WHEN shipping_limit_date IS NULL THEN '-' ELSE CAST(length(shipping_limit_date) AS VARCHAR) || ':' || shipping_limit_date END, CASE WHEN price IS NULL THEN '-' ELSE CAST(length(price) AS VARCHAR) || ':' || price END, CASE WHEN freight_value IS NULL THEN '-' ELSE CAST(length(freight_value) AS VARCHAR) || ':' || freight_value END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM order_items_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'order_items' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN order_item_id IS NULL THEN '-' ELSE CAST(length(order_item_id) AS VARCHAR) || ':' || order_item_id END, CASE WHEN product_id IS NULL THEN '-' ELSE CAST(length(product_id) AS VARCHAR) || ':' || product_id END, CASE WHEN seller_id IS NULL THEN '-' ELSE CAST(length(seller_id) AS VARCHAR) || ':' || seller_id END, CASE WHEN shipping_limit_date IS NULL THEN '-' ELSE CAST(length(shipping_limit_date) AS VARCHAR) || ':' || shipping_limit_date END, CASE WHEN price IS NULL THEN '-' ELSE CAST(length(price) AS VARCHAR) || ':' || price END, CASE WHEN freight_value IS NULL THEN '-' ELSE CAST(length(freight_value) AS VARCHAR) || ':' || freight_value END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM order_items_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'customers' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN customer_id IS NULL THEN '-' ELSE CAST(length(customer_id) AS VARCHAR) || ':' || customer_id END, CASE WHEN customer_unique_id IS NULL THEN '-' ELSE CAST(length(customer_unique_id) AS VARCHAR) || ':' || customer_unique_id END, CASE WHEN customer_zip_code_prefix IS NULL THEN '-' ELSE CAST(length(customer_zip_code_prefix) AS VARCHAR) || ':' || customer_zip_code_prefix END, CASE WHEN customer_city IS NULL THEN '-' ELSE CAST(length(customer_city) AS VARCHAR) || ':' || customer_city END, CASE WHEN customer_state IS NULL THEN '-' ELSE CAST(length(customer_state) AS VARCHAR) || ':' || customer_state END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM customers_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'customers' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN customer_id IS NULL THEN '-' ELSE CAST(length(customer_id) AS VARCHAR) || ':' || customer_id END, CASE WHEN customer_unique_id IS NULL THEN '-' ELSE CAST(length(customer_unique_id) AS VARCHAR) || ':' || customer_unique_id END, CASE WHEN customer_zip_code_prefix IS NULL THEN '-' ELSE CAST(length(customer_zip_code_prefix) AS VARCHAR) || ':' || customer_zip_code_prefix END, CASE WHEN customer_city IS NULL THEN '-' ELSE CAST(length(customer_city) AS VARCHAR) || ':' || customer_city END, CASE WHEN customer_state IS NULL THEN '-' ELSE CAST(length(customer_state) AS VARCHAR) || ':' || customer_state END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM customers_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'payments' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN payment_sequential IS NULL THEN '-' ELSE CAST(length(payment_sequential) AS VARCHAR) || ':' || payment_sequential END, CASE WHEN payment_type IS NULL THEN '-' ELSE CAST(length(payment_type) AS VARCHAR) || ':' || payment_type END, CASE WHEN payment_installments IS NULL THEN '-' ELSE CAST(length(payment_installments) AS VARCHAR) || ':' || payment_installments END, CASE WHEN payment_value IS NULL THEN '-' ELSE CAST(length(payment_value) AS VARCHAR) || ':' || payment_value END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM payments_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'payments' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN payment_sequential IS NULL THEN '-' ELSE CAST(length(payment_sequential) AS VARCHAR) || ':' || payment_sequential END, CASE WHEN payment_type IS NULL THEN '-' ELSE CAST(length(payment_type) AS VARCHAR) || ':' || payment_type END, CASE WHEN payment_installments IS NULL THEN '-' ELSE CAST(length(payment_installments) AS VARCHAR) || ':' || payment_installments END, CASE WHEN payment_value IS NULL THEN '-' ELSE CAST(length(payment_value) AS VARCHAR) || ':' || payment_value END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM payments_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'reviews' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN review_id IS NULL THEN '-' ELSE CAST(length(review_id) AS VARCHAR) || ':' || review_id END, CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN review_score IS NULL THEN '-' ELSE CAST(length(review_score) AS VARCHAR) || ':' || review_score END, CASE WHEN review_comment_title IS NULL THEN '-' ELSE CAST(length(review_comment_title) AS VARCHAR) || ':' || review_comment_title END, CASE WHEN review_comment_message IS NULL THEN '-' ELSE CAST(length(review_comment_message) AS VARCHAR) || ':' || review_comment_message END, CASE WHEN review_creation_date IS NULL THEN '-' ELSE CAST(length(review_creation_date) AS VARCHAR) || ':' || review_creation_date END, CASE WHEN review_answer_timestamp IS NULL THEN '-' ELSE CAST(length(review_answer_timestamp) AS VARCHAR) || ':' || review_answer_timestamp END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM reviews_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'reviews' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN review_id IS NULL THEN '-' ELSE CAST(length(review_id) AS VARCHAR) || ':' || review_id END, CASE WHEN order_id IS NULL THEN '-' ELSE CAST(length(order_id) AS VARCHAR) || ':' || order_id END, CASE WHEN review_score IS NULL THEN '-' ELSE CAST(length(review_score) AS VARCHAR) || ':' || review_score END, CASE WHEN review_comment_title IS NULL THEN '-' ELSE CAST(length(review_comment_title) AS VARCHAR) || ':' || review_comment_title END, CASE WHEN review_comment_message IS NULL THEN '-' ELSE CAST(length(review_comment_message) AS VARCHAR) || ':' || review_comment_message END, CASE WHEN review_creation_date IS NULL THEN '-' ELSE CAST(length(review_creation_date) AS VARCHAR) || ':' || review_creation_date END, CASE WHEN review_answer_timestamp IS NULL THEN '-' ELSE CAST(length(review_answer_timestamp) AS VARCHAR) || ':' || review_answer_timestamp END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM reviews_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'products' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN product_id IS NULL THEN '-' ELSE CAST(length(product_id) AS VARCHAR) || ':' || product_id END, CASE WHEN product_category_name IS NULL THEN '-' ELSE CAST(length(product_category_name) AS VARCHAR) || ':' || product_category_name END, CASE WHEN product_name_lenght IS NULL THEN '-' ELSE CAST(length(product_name_lenght) AS VARCHAR) || ':' || product_name_lenght END, CASE WHEN product_description_lenght IS NULL THEN '-' ELSE CAST(length(product_description_lenght) AS VARCHAR) || ':' || product_description_lenght END, CASE WHEN product_photos_qty IS NULL THEN '-' ELSE CAST(length(product_photos_qty) AS VARCHAR) || ':' || product_photos_qty END, CASE WHEN product_weight_g IS NULL THEN '-' ELSE CAST(length(product_weight_g) AS VARCHAR) || ':' || product_weight_g END, CASE WHEN product_length_cm IS NULL THEN '-' ELSE CAST(length(product_length_cm) AS VARCHAR) || ':' || product_length_cm END, CASE WHEN product_height_cm IS NULL THEN '-' ELSE CAST(length(product_height_cm) AS VARCHAR) || ':' || product_height_cm END, CASE WHEN product_width_cm IS NULL THEN '-' ELSE CAST(length(product_width_cm) AS VARCHAR) || ':' || product_width_cm END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM products_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'products' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN product_id IS NULL THEN '-' ELSE CAST(length(product_id) AS VARCHAR) || ':' || product_id END, CASE WHEN product_category_name IS NULL THEN '-' ELSE CAST(length(product_category_name) AS VARCHAR) || ':' || product_category_name END, CASE WHEN product_name_lenght IS NULL THEN '-' ELSE CAST(length(product_name_lenght) AS VARCHAR) || ':' || product_name_lenght END, CASE WHEN product_description_lenght IS NULL THEN '-' ELSE CAST(length(product_description_lenght) AS VARCHAR) || ':' || product_description_lenght END, CASE WHEN product_photos_qty IS NULL THEN '-' ELSE CAST(length(product_photos_qty) AS VARCHAR) || ':' || product_photos_qty END, CASE WHEN product_weight_g IS NULL THEN '-' ELSE CAST(length(product_weight_g) AS VARCHAR) || ':' || product_weight_g END, CASE WHEN product_length_cm IS NULL THEN '-' ELSE CAST(length(product_length_cm) AS VARCHAR) || ':' || product_length_cm END, CASE WHEN product_height_cm IS NULL THEN '-' ELSE CAST(length(product_height_cm) AS VARCHAR) || ':' || product_height_cm END, CASE WHEN product_width_cm IS NULL THEN '-' ELSE CAST(length(product_width_cm) AS VARCHAR) || ':' || product_width_cm END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM products_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'sellers' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN seller_id IS NULL THEN '-' ELSE CAST(length(seller_id) AS VARCHAR) || ':' || seller_id END, CASE WHEN seller_zip_code_prefix IS NULL THEN '-' ELSE CAST(length(seller_zip_code_prefix) AS VARCHAR) || ':' || seller_zip_code_prefix END, CASE WHEN seller_city IS NULL THEN '-' ELSE CAST(length(seller_city) AS VARCHAR) || ':' || seller_city END, CASE WHEN seller_state IS NULL THEN '-' ELSE CAST(length(seller_state) AS VARCHAR) || ':' || seller_state END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM sellers_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'sellers' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN seller_id IS NULL THEN '-' ELSE CAST(length(seller_id) AS VARCHAR) || ':' || seller_id END, CASE WHEN seller_zip_code_prefix IS NULL THEN '-' ELSE CAST(length(seller_zip_code_prefix) AS VARCHAR) || ':' || seller_zip_code_prefix END, CASE WHEN seller_city IS NULL THEN '-' ELSE CAST(length(seller_city) AS VARCHAR) || ':' || seller_city END, CASE WHEN seller_state IS NULL THEN '-' ELSE CAST(length(seller_state) AS VARCHAR) || ':' || seller_state END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM sellers_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'geolocation' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN geolocation_zip_code_prefix IS NULL THEN '-' ELSE CAST(length(geolocation_zip_code_prefix) AS VARCHAR) || ':' || geolocation_zip_code_prefix END, CASE WHEN geolocation_lat IS NULL THEN '-' ELSE CAST(length(geolocation_lat) AS VARCHAR) || ':' || geolocation_lat END, CASE WHEN geolocation_lng IS NULL THEN '-' ELSE CAST(length(geolocation_lng) AS VARCHAR) || ':' || geolocation_lng END, CASE WHEN geolocation_city IS NULL THEN '-' ELSE CAST(length(geolocation_city) AS VARCHAR) || ':' || geolocation_city END, CASE WHEN geolocation_state IS NULL THEN '-' ELSE CAST(length(geolocation_state) AS VARCHAR) || ':' || geolocation_state END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM geolocation_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'geolocation' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN geolocation_zip_code_prefix IS NULL THEN '-' ELSE CAST(length(geolocation_zip_code_prefix) AS VARCHAR) || ':' || geolocation_zip_code_prefix END, CASE WHEN geolocation_lat IS NULL THEN '-' ELSE CAST(length(geolocation_lat) AS VARCHAR) || ':' || geolocation_lat END, CASE WHEN geolocation_lng IS NULL THEN '-' ELSE CAST(length(geolocation_lng) AS VARCHAR) || ':' || geolocation_lng END, CASE WHEN geolocation_city IS NULL THEN '-' ELSE CAST(length(geolocation_city) AS VARCHAR) || ':' || geolocation_city END, CASE WHEN geolocation_state IS NULL THEN '-' ELSE CAST(length(geolocation_state) AS VARCHAR) || ':' || geolocation_state END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM geolocation_w GROUP BY 1, 2, 3
UNION ALL
SELECT 'raw' AS layer, 'category_translation' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN product_category_name IS NULL THEN '-' ELSE CAST(length(product_category_name) AS VARCHAR) || ':' || product_category_name END, CASE WHEN product_category_name_english IS NULL THEN '-' ELSE CAST(length(product_category_name_english) AS VARCHAR) || ':' || product_category_name_english END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM category_translation_raw GROUP BY 1, 2, 3
UNION ALL
SELECT 'ods' AS layer, 'category_translation' AS entity, CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) AS ds_utc,
         count(*) AS row_count, CAST(sum(CAST(CAST(('0x' || substr(md5(concat_ws('|', CASE WHEN product_category_name IS NULL THEN '-' ELSE CAST(length(product_category_name) AS VARCHAR) || ':' || product_category_name END, CASE WHEN product_category_name_english IS NULL THEN '-' ELSE CAST(length(product_category_name_english) AS VARCHAR) || ':' || product_category_name_english END)), 1, 15)) AS BIGINT) AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS checksum
  FROM category_translation_w GROUP BY 1, 2, 3
