-- Monthly scorecard per seller over the item fact.
SELECT seller_id, strftime(order_purchase_ts, '%Y-%m') AS month, count(*) AS items,
       CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS revenue,
       avg(CAST(delivered_customer_ts > estimated_delivery_ts AS INT)) AS late_share, avg(review_score) AS avg_review
FROM fact WHERE order_purchase_ts IS NOT NULL
GROUP BY ALL
