-- Orders conformed from loads before 2024-07-01, plus orders first seen later.
,
target AS (
  SELECT order_id, customer_id, order_status, t_order_purchase_timestamp AS order_purchase_ts,
         t_order_approved_at AS order_approved_ts, t_order_delivered_carrier_date AS delivered_carrier_ts,
         t_order_delivered_customer_date AS delivered_customer_ts, t_order_estimated_delivery_date AS estimated_delivery_ts
  FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, order_id DESC NULLS LAST,
           customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
           order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
           order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST) AS rn
    FROM orders_chk WHERE reasons = '' AND _ingested_at < TIMESTAMPTZ '2024-07-01 00:00:00+00'
  ) WHERE rn = 1
)
SELECT * FROM target
UNION ALL
SELECT * FROM orders_c WHERE order_id NOT IN (SELECT order_id FROM target)
