-- Payment reconciliation summing each side once over conformed orders.
,
m AS (SELECT CASE WHEN items = 0 THEN 0.0 ELSE 100.0 * CAST(abs(pay - items) AS DOUBLE) / CAST(items AS DOUBLE) END AS a FROM (SELECT (SELECT coalesce(sum(payment_value), 0) FROM payments_c WHERE order_id IN (SELECT order_id FROM orders_c)) AS pay, (SELECT coalesce(sum(price + freight_value), 0) FROM order_items_c WHERE order_id IN (SELECT order_id FROM orders_c)) AS items))
SELECT 'payments_items_recon' AS check_name, 'ods.*' AS table_name, 'soft' AS level,
       CASE WHEN a <= 10 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(10 AS DOUBLE) AS threshold, '|pay-items|/items %' AS details
FROM m
