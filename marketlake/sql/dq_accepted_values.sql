-- Conformed order statuses outside the accepted set.
,
m AS (SELECT count_if(order_status NOT IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled')) AS a FROM orders_c)
SELECT 'accepted_values_order_status' AS check_name, 'ods.orders' AS table_name, 'hard' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'order_status outside accepted set' AS details
FROM m
