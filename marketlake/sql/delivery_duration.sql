-- Whole days and hours from purchase to delivery.
SELECT order_id,
       CAST(floor(date_diff('second', order_purchase_ts, delivered_customer_ts) / 86400) AS BIGINT) AS days,
       CAST(date_diff('second', order_purchase_ts, delivered_customer_ts) AS DOUBLE) / 3600.0 AS hours
FROM orders_c WHERE order_purchase_ts IS NOT NULL AND delivered_customer_ts IS NOT NULL
