-- Orders placed, approved and delivered per day, each on its own date.
,
spine AS (SELECT CAST(d AS DATE) AS ds_utc FROM range(DATE '2023-01-01', DATE '2025-04-01', INTERVAL 1 DAY) t(d))
SELECT s.ds_utc,
       (SELECT count(*) FROM orders_c WHERE CAST(order_purchase_ts AS DATE) = s.ds_utc) AS placed,
       (SELECT count(*) FROM orders_c WHERE CAST(order_approved_ts AS DATE) = s.ds_utc) AS approved,
       (SELECT count(*) FROM orders_c WHERE CAST(delivered_customer_ts AS DATE) = s.ds_utc) AS delivered
FROM spine s
