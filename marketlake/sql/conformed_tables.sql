-- Conformed tables as CTEs: drop filter, typed columns, failed rules, latest valid row.
-- Each entity E yields E_chk (rows past the drop filter with typed t_* columns and reasons),
-- E_w (winning raw row per key) and E_c (the conformed table).
WITH
orders_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_purchase_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_purchase_timestamp, '%Y-%m-%d') END AS t_order_purchase_timestamp,
    CASE WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_approved_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_approved_at, '%Y-%m-%d') END AS t_order_approved_at,
    CASE WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_carrier_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_carrier_date, '%Y-%m-%d') END AS t_order_delivered_carrier_date,
    CASE WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_delivered_customer_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_delivered_customer_date, '%Y-%m-%d') END AS t_order_delivered_customer_date,
    CASE WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(order_estimated_delivery_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(order_estimated_delivery_date, '%Y-%m-%d') END AS t_order_estimated_delivery_date
  FROM orders_raw
  WHERE order_id IS NOT NULL
),
orders_chk AS (
  SELECT *, concat_ws(',', CASE WHEN customer_id IS NULL THEN 'not_null:customer_id' END, CASE WHEN order_status IS NULL THEN 'not_null:order_status' END, CASE WHEN order_purchase_timestamp IS NOT NULL AND order_purchase_timestamp <> '' AND t_order_purchase_timestamp IS NULL THEN 'cast:order_purchase_timestamp' END, CASE WHEN order_approved_at IS NOT NULL AND order_approved_at <> '' AND t_order_approved_at IS NULL THEN 'cast:order_approved_at' END, CASE WHEN order_delivered_carrier_date IS NOT NULL AND order_delivered_carrier_date <> '' AND t_order_delivered_carrier_date IS NULL THEN 'cast:order_delivered_carrier_date' END, CASE WHEN order_delivered_customer_date IS NOT NULL AND order_delivered_customer_date <> '' AND t_order_delivered_customer_date IS NULL THEN 'cast:order_delivered_customer_date' END, CASE WHEN order_estimated_delivery_date IS NOT NULL AND order_estimated_delivery_date <> '' AND t_order_estimated_delivery_date IS NULL THEN 'cast:order_estimated_delivery_date' END) AS reasons
  FROM orders_t
),
orders_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM orders_chk WHERE reasons = ''
  ) WHERE rn = 1
),
orders_c AS (
  SELECT order_id AS order_id, customer_id AS customer_id, order_status AS order_status, t_order_purchase_timestamp AS order_purchase_ts, t_order_approved_at AS order_approved_ts, t_order_delivered_carrier_date AS delivered_carrier_ts, t_order_delivered_customer_date AS delivered_customer_ts, t_order_estimated_delivery_date AS estimated_delivery_ts
  FROM orders_w
),
order_items_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_item_id, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(order_item_id) AS INTEGER) END AS t_order_item_id,
    CASE WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(shipping_limit_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(shipping_limit_date, '%Y-%m-%d') END AS t_shipping_limit_date,
    CASE WHEN regexp_full_match(price, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(price) AS DECIMAL(18,2)) END AS t_price,
    CASE WHEN regexp_full_match(freight_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(freight_value) AS DECIMAL(18,2)) END AS t_freight_value
  FROM order_items_raw
  WHERE order_id IS NOT NULL AND order_item_id IS NOT NULL AND regexp_full_match(coalesce(order_item_id, ''), '[0-9]+')
),
order_items_chk AS (
  SELECT *, concat_ws(',', CASE WHEN order_item_id IS NOT NULL AND order_item_id <> '' AND t_order_item_id IS NULL THEN 'cast:order_item_id' END, CASE WHEN shipping_limit_date IS NOT NULL AND shipping_limit_date <> '' AND t_shipping_limit_date IS NULL THEN 'cast:shipping_limit_date' END, CASE WHEN price IS NOT NULL AND price <> '' AND t_price IS NULL THEN 'cast:price' END, CASE WHEN freight_value IS NOT NULL AND freight_value <> '' AND t_freight_value IS NULL THEN 'cast:freight_value' END) AS reasons
  FROM order_items_t
),
order_items_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, t_order_item_id ORDER BY _ingested_at DESC, order_id DESC NULLS LAST, order_item_id DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) AS rn
    FROM order_items_chk WHERE reasons = ''
  ) WHERE rn = 1
),
order_items_c AS (
  SELECT order_id AS order_id, t_order_item_id AS order_item_id, product_id AS product_id, seller_id AS seller_id, t_shipping_limit_date AS shipping_limit_ts, t_price AS price, t_freight_value AS freight_value
  FROM order_items_w
),
customers_t AS (
  SELECT *
  FROM customers_raw
  WHERE customer_id IS NOT NULL
),
customers_chk AS (
  SELECT *, '' AS reasons
  FROM customers_t
),
customers_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY _ingested_at DESC, customer_id DESC NULLS LAST, customer_unique_id DESC NULLS LAST, customer_zip_code_prefix DESC NULLS LAST, customer_city DESC NULLS LAST, customer_state DESC NULLS LAST) AS rn
    FROM customers_chk WHERE reasons = ''
  ) WHERE rn = 1
),
customers_c AS (
  SELECT customer_id AS customer_id, customer_unique_id AS customer_unique_id, customer_zip_code_prefix AS customer_zip_code_prefix, customer_city AS customer_city, customer_state AS customer_state
  FROM customers_w
),
payments_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(payment_sequential, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(payment_sequential) AS INTEGER) END AS t_payment_sequential,
    CASE WHEN regexp_full_match(payment_installments, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(payment_installments) AS INTEGER) END AS t_payment_installments,
    CASE WHEN regexp_full_match(payment_value, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(payment_value) AS DECIMAL(18,2)) END AS t_payment_value
  FROM payments_raw
  WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL AND regexp_full_match(coalesce(payment_sequential, ''), '[0-9]+')
),
payments_chk AS (
  SELECT *, concat_ws(',', CASE WHEN payment_sequential IS NOT NULL AND payment_sequential <> '' AND t_payment_sequential IS NULL THEN 'cast:payment_sequential' END, CASE WHEN payment_installments IS NOT NULL AND payment_installments <> '' AND t_payment_installments IS NULL THEN 'cast:payment_installments' END, CASE WHEN payment_value IS NOT NULL AND payment_value <> '' AND t_payment_value IS NULL THEN 'cast:payment_value' WHEN t_payment_value IS NULL THEN 'not_null:payment_value' WHEN t_payment_value < 0 THEN 'check:payment_value' END) AS reasons
  FROM payments_t
),
payments_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, t_payment_sequential ORDER BY _ingested_at DESC, order_id DESC NULLS LAST, payment_sequential DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) AS rn
    FROM payments_chk WHERE reasons = ''
  ) WHERE rn = 1
),
payments_c AS (
  SELECT order_id AS order_id, t_payment_sequential AS payment_sequential, payment_type AS payment_type, t_payment_installments AS payment_installments, t_payment_value AS payment_value
  FROM payments_w
),
reviews_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(review_score, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(review_score) AS INTEGER) END AS t_review_score,
    CASE WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(review_creation_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(review_creation_date, '%Y-%m-%d') END AS t_review_creation_date,
    CASE WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d %H:%M:%S') WHEN regexp_full_match(review_answer_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(review_answer_timestamp, '%Y-%m-%d') END AS t_review_answer_timestamp
  FROM reviews_raw
  WHERE review_id IS NOT NULL
),
reviews_chk AS (
  SELECT *, concat_ws(',', CASE WHEN review_score IS NOT NULL AND review_score <> '' AND t_review_score IS NULL THEN 'cast:review_score' WHEN t_review_score < 1 OR t_review_score > 5 THEN 'check:review_score' END, CASE WHEN review_creation_date IS NOT NULL AND review_creation_date <> '' AND t_review_creation_date IS NULL THEN 'cast:review_creation_date' END, CASE WHEN review_answer_timestamp IS NOT NULL AND review_answer_timestamp <> '' AND t_review_answer_timestamp IS NULL THEN 'cast:review_answer_timestamp' END) AS reasons
  FROM reviews_t
),
reviews_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _ingested_at DESC, review_id DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) AS rn
    FROM reviews_chk WHERE reasons = ''
  ) WHERE rn = 1
),
reviews_c AS (
  SELECT review_id AS review_id, order_id AS order_id, t_review_score AS review_score, review_comment_title AS review_comment_title, review_comment_message AS review_comment_message, t_review_creation_date AS review_creation_ts, t_review_answer_timestamp AS review_answer_ts
  FROM reviews_w
),
products_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(product_name_lenght, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_name_lenght) AS INTEGER) END AS t_product_name_lenght,
    CASE WHEN regexp_full_match(product_description_lenght, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_description_lenght) AS INTEGER) END AS t_product_description_lenght,
    CASE WHEN regexp_full_match(product_photos_qty, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_photos_qty) AS INTEGER) END AS t_product_photos_qty,
    CASE WHEN regexp_full_match(product_weight_g, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_weight_g) AS INTEGER) END AS t_product_weight_g,
    CASE WHEN regexp_full_match(product_length_cm, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_length_cm) AS INTEGER) END AS t_product_length_cm,
    CASE WHEN regexp_full_match(product_height_cm, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_height_cm) AS INTEGER) END AS t_product_height_cm,
    CASE WHEN regexp_full_match(product_width_cm, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim(product_width_cm) AS INTEGER) END AS t_product_width_cm
  FROM products_raw
  WHERE product_id IS NOT NULL
),
products_chk AS (
  SELECT *, concat_ws(',', CASE WHEN product_name_lenght IS NOT NULL AND product_name_lenght <> '' AND t_product_name_lenght IS NULL THEN 'cast:product_name_lenght' END, CASE WHEN product_description_lenght IS NOT NULL AND product_description_lenght <> '' AND t_product_description_lenght IS NULL THEN 'cast:product_description_lenght' END, CASE WHEN product_photos_qty IS NOT NULL AND product_photos_qty <> '' AND t_product_photos_qty IS NULL THEN 'cast:product_photos_qty' END, CASE WHEN product_weight_g IS NOT NULL AND product_weight_g <> '' AND t_product_weight_g IS NULL THEN 'cast:product_weight_g' WHEN t_product_weight_g < 0 THEN 'check:product_weight_g' END, CASE WHEN product_length_cm IS NOT NULL AND product_length_cm <> '' AND t_product_length_cm IS NULL THEN 'cast:product_length_cm' WHEN t_product_length_cm < 0 THEN 'check:product_length_cm' END, CASE WHEN product_height_cm IS NOT NULL AND product_height_cm <> '' AND t_product_height_cm IS NULL THEN 'cast:product_height_cm' WHEN t_product_height_cm < 0 THEN 'check:product_height_cm' END, CASE WHEN product_width_cm IS NOT NULL AND product_width_cm <> '' AND t_product_width_cm IS NULL THEN 'cast:product_width_cm' WHEN t_product_width_cm < 0 THEN 'check:product_width_cm' END) AS reasons
  FROM products_t
),
products_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY _ingested_at DESC, product_id DESC NULLS LAST, product_category_name DESC NULLS LAST, product_name_lenght DESC NULLS LAST, product_description_lenght DESC NULLS LAST, product_photos_qty DESC NULLS LAST, product_weight_g DESC NULLS LAST, product_length_cm DESC NULLS LAST, product_height_cm DESC NULLS LAST, product_width_cm DESC NULLS LAST) AS rn
    FROM products_chk WHERE reasons = ''
  ) WHERE rn = 1
),
products_c AS (
  SELECT product_id AS product_id, product_category_name AS product_category_name, t_product_name_lenght AS product_name_length, t_product_description_lenght AS product_description_length, t_product_photos_qty AS product_photos_qty, t_product_weight_g AS product_weight_g, t_product_length_cm AS product_length_cm, t_product_height_cm AS product_height_cm, t_product_width_cm AS product_width_cm
  FROM products_w
),
sellers_t AS (
  SELECT *
  FROM sellers_raw
  WHERE seller_id IS NOT NULL
),
sellers_chk AS (
  SELECT *, concat_ws(',', CASE WHEN length(seller_state) > 2 THEN 'length:seller_state' END) AS reasons
  FROM sellers_t
),
sellers_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seller_id ORDER BY _ingested_at DESC, seller_id DESC NULLS LAST, seller_zip_code_prefix DESC NULLS LAST, seller_city DESC NULLS LAST, seller_state DESC NULLS LAST) AS rn
    FROM sellers_chk WHERE reasons = ''
  ) WHERE rn = 1
),
sellers_c AS (
  SELECT seller_id AS seller_id, seller_zip_code_prefix AS seller_zip_code_prefix, seller_city AS seller_city, seller_state AS seller_state
  FROM sellers_w
),
geolocation_t AS (
  SELECT *,
    CASE WHEN regexp_full_match(geolocation_lat, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(geolocation_lat) AS DECIMAL(10,6)) END AS t_geolocation_lat,
    CASE WHEN regexp_full_match(geolocation_lng, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim(geolocation_lng) AS DECIMAL(10,6)) END AS t_geolocation_lng
  FROM geolocation_raw
  WHERE geolocation_zip_code_prefix IS NOT NULL
),
geolocation_chk AS (
  SELECT *, concat_ws(',', CASE WHEN geolocation_lat IS NOT NULL AND geolocation_lat <> '' AND t_geolocation_lat IS NULL THEN 'cast:geolocation_lat' WHEN t_geolocation_lat IS NULL THEN 'not_null:geolocation_lat' END, CASE WHEN geolocation_lng IS NOT NULL AND geolocation_lng <> '' AND t_geolocation_lng IS NULL THEN 'cast:geolocation_lng' WHEN t_geolocation_lng IS NULL THEN 'not_null:geolocation_lng' END, CASE WHEN length(geolocation_state) > 2 THEN 'length:geolocation_state' END) AS reasons
  FROM geolocation_t
),
geolocation_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY geolocation_zip_code_prefix, t_geolocation_lat, t_geolocation_lng ORDER BY _ingested_at DESC, geolocation_zip_code_prefix DESC NULLS LAST, geolocation_lat DESC NULLS LAST, geolocation_lng DESC NULLS LAST, geolocation_city DESC NULLS LAST, geolocation_state DESC NULLS LAST) AS rn
    FROM geolocation_chk WHERE reasons = ''
  ) WHERE rn = 1
),
geolocation_c AS (
  SELECT geolocation_zip_code_prefix AS zip_code_prefix, t_geolocation_lat AS lat, t_geolocation_lng AS lng, geolocation_city AS city, geolocation_state AS state
  FROM geolocation_w
),
category_translation_t AS (
  SELECT *
  FROM category_translation_raw
  WHERE product_category_name IS NOT NULL
),
category_translation_chk AS (
  SELECT *, '' AS reasons
  FROM category_translation_t
),
category_translation_w AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY product_category_name ORDER BY _ingested_at DESC, product_category_name DESC NULLS LAST, product_category_name_english DESC NULLS LAST) AS rn
    FROM category_translation_chk WHERE reasons = ''
  ) WHERE rn = 1
),
category_translation_c AS (
  SELECT product_category_name AS product_category_name, product_category_name_english AS product_category_name_english
  FROM category_translation_w
)
