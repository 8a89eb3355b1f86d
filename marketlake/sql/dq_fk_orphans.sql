-- Conformed items whose order is not a conformed order.
,
m AS (SELECT count(*) AS a FROM order_items_c i WHERE NOT EXISTS (SELECT 1 FROM orders_c o WHERE o.order_id = i.order_id))
SELECT 'fk_items_orders' AS check_name, 'ods.order_items' AS table_name, 'hard' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'items without parent order' AS details
FROM m
