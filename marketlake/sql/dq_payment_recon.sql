-- Payment reconciliation with payments and items joined to orders in one query (fan-out kept).
,
m AS (SELECT CASE WHEN items = 0 THEN 0.0 ELSE 100.0 * CAST(abs(pay - items) AS DOUBLE) / CAST(items AS DOUBLE) END AS a FROM (SELECT coalesce(sum(p.payment_value), 0) AS pay, coalesce(sum(i.price + i.freight_value), 0) AS items FROM orders_c o LEFT JOIN payments_c p ON p.order_id = o.order_id LEFT JOIN order_items_c i ON i.order_id = o.order_id))
SELECT 'payments_items_recon' AS check_name, 'ods.*' AS table_name, 'soft' AS level,
       CASE WHEN a <= 10 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(10 AS DOUBLE) AS threshold, '|pay-items|/items %' AS details
FROM m
