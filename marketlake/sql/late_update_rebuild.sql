-- Days to rebuild after loads from 2024-07-01: dates of orders whose conformed rows changed.
,
orders_b AS (
  SELECT order_id AS order_id, customer_id AS customer_id, order_status AS order_status, t_order_purchase_timestamp AS order_purchase_ts, t_order_approved_at AS order_approved_ts, t_order_delivered_carrier_date AS delivered_carrier_ts, t_order_delivered_customer_date AS delivered_customer_ts, t_order_estimated_delivery_date AS estimated_delivery_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, order_id DESC NULLS LAST, customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST, order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST, order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM orders_chk WHERE reasons = '' AND _ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  ) WHERE rn = 1
),
order_items_b AS (
  SELECT order_id AS order_id, t_order_item_id AS order_item_id, product_id AS product_id, seller_id AS seller_id, t_shipping_limit_date AS shipping_limit_ts, t_price AS price, t_freight_value AS freight_value FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, t_order_item_id ORDER BY _ingested_at DESC, order_id DESC NULLS LAST, order_item_id DESC NULLS LAST, product_id DESC NULLS LAST, seller_id DESC NULLS LAST, shipping_limit_date DESC NULLS LAST, price DESC NULLS LAST, freight_value DESC NULLS LAST) AS rn
    FROM order_items_chk WHERE reasons = '' AND _ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  ) WHERE rn = 1
),
payments_b AS (
  SELECT order_id AS order_id, t_payment_sequential AS payment_sequential, payment_type AS payment_type, t_payment_installments AS payment_installments, t_payment_value AS payment_value FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id, t_payment_sequential ORDER BY _ingested_at DESC, order_id DESC NULLS LAST, payment_sequential DESC NULLS LAST, payment_type DESC NULLS LAST, payment_installments DESC NULLS LAST, payment_value DESC NULLS LAST) AS rn
    FROM payments_chk WHERE reasons = '' AND _ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  ) WHERE rn = 1
),
reviews_b AS (
  SELECT review_id AS review_id, order_id AS order_id, t_review_score AS review_score, review_comment_title AS review_comment_title, review_comment_message AS review_comment_message, t_review_creation_date AS review_creation_ts, t_review_answer_timestamp AS review_answer_ts FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY _ingested_at DESC, review_id DESC NULLS LAST, order_id DESC NULLS LAST, review_score DESC NULLS LAST, review_comment_title DESC NULLS LAST, review_comment_message DESC NULLS LAST, review_creation_date DESC NULLS LAST, review_answer_timestamp DESC NULLS LAST) AS rn
    FROM reviews_chk WHERE reasons = '' AND _ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  ) WHERE rn = 1
),
changed AS (
  SELECT order_id FROM ((SELECT * FROM orders_b EXCEPT SELECT * FROM orders_c) UNION ALL (SELECT * FROM orders_c EXCEPT SELECT * FROM orders_b)) WHERE order_id IS NOT NULL
  UNION
  SELECT order_id FROM ((SELECT * FROM order_items_b EXCEPT SELECT * FROM order_items_c) UNION ALL (SELECT * FROM order_items_c EXCEPT SELECT * FROM order_items_b)) WHERE order_id IS NOT NULL
  UNION
  SELECT order_id FROM ((SELECT * FROM payments_b EXCEPT SELECT * FROM payments_c) UNION ALL (SELECT * FROM payments_c EXCEPT SELECT * FROM payments_b)) WHERE order_id IS NOT NULL
  UNION
  SELECT order_id FROM ((SELECT * FROM reviews_b EXCEPT SELECT * FROM reviews_c) UNION ALL (SELECT * FROM reviews_c EXCEPT SELECT * FROM reviews_b)) WHERE order_id IS NOT NULL
),
versions AS (
  SELECT order_id, order_purchase_ts, order_approved_ts, delivered_customer_ts FROM orders_b
  UNION ALL SELECT order_id, order_purchase_ts, order_approved_ts, delivered_customer_ts FROM orders_c
),
touched AS (SELECT * FROM versions WHERE order_id IN (SELECT order_id FROM changed))
SELECT DISTINCT ds_utc FROM (
  SELECT CAST(order_purchase_ts AS DATE) AS ds_utc FROM touched
  UNION ALL SELECT CAST(order_approved_ts AS DATE) FROM touched
  UNION ALL SELECT CAST(delivered_customer_ts AS DATE) FROM touched
) WHERE ds_utc IS NOT NULL
