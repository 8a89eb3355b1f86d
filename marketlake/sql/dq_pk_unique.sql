-- Order ids occurring more than once in the conformed orders.
,
m AS (SELECT count(*) AS a FROM (SELECT order_id FROM orders_c GROUP BY order_id HAVING count(*) > 1))
SELECT 'pk_unique_orders' AS check_name, 'ods.orders' AS table_name, 'hard' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'order_id duplicates' AS details
FROM m
