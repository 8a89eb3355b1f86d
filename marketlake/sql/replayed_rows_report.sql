-- Raw loads holding repeated identical rows.
, per_batch AS (
  SELECT 'orders_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM orders_raw GROUP BY order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at, order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'order_items_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM order_items_raw GROUP BY order_id, order_item_id, product_id, seller_id, shipping_limit_date, price, freight_value, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'customers_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM customers_raw GROUP BY customer_id, customer_unique_id, customer_zip_code_prefix, customer_city, customer_state, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'payments_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM payments_raw GROUP BY order_id, payment_sequential, payment_type, payment_installments, payment_value, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'reviews_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM reviews_raw GROUP BY review_id, order_id, review_score, review_comment_title, review_comment_message, review_creation_date, review_answer_timestamp, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'products_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM products_raw GROUP BY product_id, product_category_name, product_name_lenght, product_description_lenght, product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'sellers_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM sellers_raw GROUP BY seller_id, seller_zip_code_prefix, seller_city, seller_state, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'geolocation_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM geolocation_raw GROUP BY geolocation_zip_code_prefix, geolocation_lat, geolocation_lng, geolocation_city, geolocation_state, _batch_id, _ingested_at) GROUP BY _batch_id
UNION ALL
  SELECT 'category_translation_raw' AS table_name, _batch_id, sum(n) AS rows, count(*) AS distinct_rows FROM (SELECT _batch_id, count(*) AS n FROM category_translation_raw GROUP BY product_category_name, product_category_name_english, _batch_id, _ingested_at) GROUP BY _batch_id
)
SELECT table_name, _batch_id, CAST(rows AS BIGINT) AS rows, distinct_rows, CAST(rows - distinct_rows AS BIGINT) AS surplus FROM per_batch WHERE rows > distinct_rows
