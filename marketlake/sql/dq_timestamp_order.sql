-- Percent of orders delivered before the carrier hand-off.
,
m AS (SELECT CASE WHEN count(*) > 0 THEN 100.0 * CAST(count_if(delivered_customer_ts < delivered_carrier_ts) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS a FROM orders_c WHERE delivered_customer_ts IS NOT NULL AND delivered_carrier_ts IS NOT NULL)
SELECT 'ts_sequence_violation' AS check_name, 'ods.orders' AS table_name, 'soft' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'delivery timestamps out of order' AS details
FROM m
