-- Share of each purchase day's orders with an approval time.
,
spine AS (SELECT CAST(d AS DATE) AS ds_utc FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
agg AS (
  SELECT CAST(order_purchase_ts AS DATE) AS ds_utc, count(order_approved_ts) AS approved, count(*) AS placed
  FROM orders_c WHERE order_purchase_ts IS NOT NULL GROUP BY 1
)
SELECT s.ds_utc, CASE WHEN placed > 0 THEN CAST(approved AS DOUBLE) / CAST(placed AS DOUBLE) END AS approval_rate
FROM spine s LEFT JOIN agg USING (ds_utc)
