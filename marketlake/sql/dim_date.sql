-- Calendar over the span of purchase dates of the conformed orders.
,
span AS (SELECT min(CAST(order_purchase_ts AS DATE)) AS lo, max(CAST(order_purchase_ts AS DATE)) AS hi FROM orders_c),
days AS (SELECT CAST(d AS DATE) AS ds_utc FROM span, range(span.lo, span.hi + INTERVAL 1 DAY, INTERVAL 1 DAY) t(d))
SELECT ds_utc, year(ds_utc) AS year, quarter(ds_utc) AS quarter, month(ds_utc) AS month, day(ds_utc) AS day,
       (isodow(ds_utc) - 1) AS weekday, strftime(ds_utc, '%Y-%m') AS year_month
FROM days
