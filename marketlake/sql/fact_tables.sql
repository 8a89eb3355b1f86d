-- The item fact and its per-order lookups, over the conformed CTEs.
,
order_review AS (
  SELECT order_id, review_score FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY review_answer_ts DESC NULLS LAST, review_creation_ts DESC NULLS LAST,
                                          review_id DESC NULLS LAST) AS rn
    FROM reviews_c WHERE order_id IS NOT NULL) WHERE rn = 1
),
last_payment AS (
  SELECT order_id, payment_sequential, payment_value, payment_type FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY payment_sequential DESC) AS rn
    FROM payments_c) WHERE rn = 1
),
fact_all AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price, i.freight_value,
         o.order_purchase_ts, o.delivered_customer_ts, o.estimated_delivery_ts,
         r.review_score, p.payment_value, p.payment_type
  FROM order_items_c i
  JOIN orders_c o USING (order_id)
  LEFT JOIN order_review r USING (order_id)
  LEFT JOIN last_payment p USING (order_id)
),
fact AS (
  SELECT * FROM fact_all WHERE product_id IS NOT NULL AND seller_id IS NOT NULL
),
delivered_items AS (
  SELECT CAST(order_purchase_ts AS DATE) AS ds_utc, order_id,
         price + freight_value AS line,
         date_diff('second', order_purchase_ts, delivered_customer_ts) AS secs,
         delivered_customer_ts > estimated_delivery_ts AS late,
         CASE WHEN review_score IS NOT NULL AND review_score <> 0 THEN review_score END AS rated,
         coalesce(review_score, 5) <= 2 AS negative
  FROM fact
  WHERE order_id IN (SELECT order_id FROM orders_c WHERE order_status = 'delivered')
)
