-- Late share and item count per purchase day and seller, groups of ten items or more.
SELECT CAST(order_purchase_ts AS DATE) AS ds_utc, seller_id,
       CASE WHEN count(delivered_customer_ts > estimated_delivery_ts) > 0
            THEN CAST(count_if(delivered_customer_ts > estimated_delivery_ts) AS DOUBLE)
                 / CAST(count(delivered_customer_ts > estimated_delivery_ts) AS DOUBLE) END AS delay_rate,
       CAST(count(*) AS BIGINT) AS orders
FROM fact WHERE order_purchase_ts IS NOT NULL
GROUP BY 1, 2 HAVING count(*) >= 10
