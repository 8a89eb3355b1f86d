-- Hours from the newest raw order ingest to 2025-04-01.
,
m AS (SELECT CAST(epoch_us(TIMESTAMPTZ '2025-04-01 00:00:00+00') - epoch_us(max(_ingested_at)) AS DOUBLE) / 3.6e9 AS a FROM orders_raw)
SELECT 'freshness_hours' AS check_name, 'raw.orders_raw' AS table_name, 'soft' AS level,
       CASE WHEN a <= 24 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(24 AS DOUBLE) AS threshold, 'max _ingested_at age (h)' AS details
FROM m
