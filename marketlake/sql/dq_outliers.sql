-- Percent of prices beyond 1.5 IQR outside the exact quartiles.
,
m AS (SELECT CASE WHEN count(*) > 0 THEN 100.0 * CAST(count_if(price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS a FROM (SELECT CAST(CAST(price * 100 AS BIGINT) AS DOUBLE) AS price FROM order_items_c WHERE price IS NOT NULL), (SELECT quantile_cont(CAST(price * 100 AS BIGINT), 0.25) AS q1, quantile_cont(CAST(price * 100 AS BIGINT), 0.75) AS q3 FROM order_items_c WHERE price IS NOT NULL))
SELECT 'outliers_price' AS check_name, 'ods.order_items' AS table_name, 'soft' AS level,
       CASE WHEN a <= 5 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(5 AS DOUBLE) AS threshold, 'price beyond 1.5 IQR' AS details
FROM m
