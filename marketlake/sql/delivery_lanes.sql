-- Delivery time, lateness and freight from seller state to customer state.
SELECT s.seller_state, c.customer_state, count(*) AS items, avg(CAST(f.freight_value AS DOUBLE)) AS avg_freight,
       avg(date_diff('second', f.order_purchase_ts, f.delivered_customer_ts) / 86400.0) AS avg_delivery_days,
       avg(CAST(f.delivered_customer_ts > f.estimated_delivery_ts AS INT)) AS late_share
FROM fact f JOIN orders_c o USING (order_id)
LEFT JOIN customers_c c ON c.customer_id = o.customer_id
LEFT JOIN sellers_c s ON s.seller_id = f.seller_id
GROUP BY ALL
