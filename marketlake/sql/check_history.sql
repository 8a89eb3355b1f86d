-- Four checks per purchase day 2023-2024 over that day's orders and their items, payments, reviews.
,
hist_spine AS (SELECT CAST(d AS DATE) AS ds_utc FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
hist_orders AS (
  SELECT order_id, CAST(order_purchase_ts AS DATE) AS ds_utc, delivered_carrier_ts, delivered_customer_ts
  FROM orders_c WHERE CAST(order_purchase_ts AS DATE) BETWEEN DATE '2023-01-01' AND DATE '2024-12-31'
),
hist_day AS (
  SELECT s.ds_utc,
    coalesce((SELECT count_if(i.price < 0 OR i.freight_value < 0) FROM order_items_c i JOIN hist_orders o USING (order_id) WHERE o.ds_utc = s.ds_utc), 0) AS neg,
    (SELECT count(*) FROM order_items_c i JOIN hist_orders o USING (order_id) WHERE o.ds_utc = s.ds_utc) AS n_items,
    (SELECT coalesce(sum(i.price + i.freight_value), 0) FROM order_items_c i JOIN hist_orders o USING (order_id) WHERE o.ds_utc = s.ds_utc) AS billed,
    (SELECT coalesce(sum(p.payment_value), 0) FROM payments_c p JOIN hist_orders o USING (order_id) WHERE o.ds_utc = s.ds_utc) AS paid,
    coalesce((SELECT count_if(r.review_score IS NULL OR r.review_score NOT BETWEEN 1 AND 5) FROM reviews_c r JOIN hist_orders o USING (order_id) WHERE o.ds_utc = s.ds_utc), 0) AS bad_reviews,
    (SELECT count_if(delivered_customer_ts < delivered_carrier_ts) FROM hist_orders o WHERE o.ds_utc = s.ds_utc AND delivered_carrier_ts IS NOT NULL AND delivered_customer_ts IS NOT NULL) AS ts_bad,
    (SELECT count(*) FROM hist_orders o WHERE o.ds_utc = s.ds_utc AND delivered_carrier_ts IS NOT NULL AND delivered_customer_ts IS NOT NULL) AS ts_n
  FROM hist_spine s
),
hist_metrics AS (
  SELECT ds_utc, 'neg_price_rate' AS check_name, 'ods.order_items' AS table_name, 'soft' AS level, 0.0 AS threshold,
         CASE WHEN n_items > 0 THEN 100.0 * CAST(neg AS DOUBLE) / CAST(n_items AS DOUBLE) END AS actual FROM hist_day
  UNION ALL
  SELECT ds_utc, 'ts_sequence_violation', 'ods.orders', 'soft', 0.0,
         CASE WHEN ts_n > 0 THEN 100.0 * CAST(ts_bad AS DOUBLE) / CAST(ts_n AS DOUBLE) END FROM hist_day
  UNION ALL
  SELECT ds_utc, 'payments_items_recon', 'ods.*', 'soft', 10.0,
         CASE WHEN billed = 0 THEN 0.0 ELSE 100.0 * CAST(abs(paid - billed) AS DOUBLE) / CAST(billed AS DOUBLE) END FROM hist_day
  UNION ALL
  SELECT ds_utc, 'reviews_score_range', 'ods.reviews', 'hard', 0.0, CAST(bad_reviews AS DOUBLE) FROM hist_day
),
history_rows AS (
  SELECT check_name, table_name, level, CASE WHEN actual <= threshold THEN 'pass' ELSE 'fail' END AS status,
         actual, threshold, CAST(ds_utc + INTERVAL 1 DAY AS TIMESTAMP) AS checked_at
  FROM hist_metrics
)
