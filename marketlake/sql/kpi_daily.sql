-- Daily KPIs over items of delivered orders, item-weighted, with every day of 2023-2024.
,
spine AS (SELECT CAST(d AS DATE) AS ds_utc FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)),
agg AS (
  SELECT ds_utc, count(DISTINCT order_id) AS orders, sum(line) AS gmv,
         sum(CAST(line * 100 AS BIGINT)) AS cents, count(line) AS n_line,
         sum(secs) AS secs_sum, count(secs) AS n_secs,
         count_if(late) AS n_late, count(late) AS n_late_base,
         sum(rated) AS rated_sum, count(rated) AS n_rated,
         count_if(negative) AS n_neg, count(*) AS n_units
  FROM delivered_items GROUP BY ds_utc
)
SELECT s.ds_utc,
       CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       CAST(gmv AS DECIMAL(18,2)) AS gmv,
       CASE WHEN n_line > 0 THEN CAST(sign(cents) * ((abs(cents) * 2 + n_line) // (2 * n_line)) / 100.0 AS DECIMAL(18,2)) END AS aov,
       CASE WHEN n_secs > 0 THEN CAST(secs_sum AS DOUBLE) / (CAST(n_secs AS DOUBLE) * 86400.0) END AS avg_delivery_days,
       CASE WHEN n_late_base > 0 THEN CAST(n_late AS DOUBLE) / CAST(n_late_base AS DOUBLE) END AS delay_rate,
       CASE WHEN n_rated > 0 THEN CAST(rated_sum AS DOUBLE) / CAST(n_rated AS DOUBLE) END AS avg_review,
       CASE WHEN n_units > 0 THEN CAST(n_neg AS DOUBLE) / CAST(n_units AS DOUBLE) END AS negative_review_ratio
FROM spine s LEFT JOIN agg USING (ds_utc)
