-- The raw orders table can be read.
,
m AS (SELECT CAST(0 AS DOUBLE) AS a FROM (SELECT count(*) FROM orders_raw))
SELECT 'required_table' AS check_name, 'orders_raw' AS table_name, 'hard' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'raw.orders_raw missing' AS details
FROM m
