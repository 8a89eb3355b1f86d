-- Orders and amount per purchase day and payment type.
SELECT CAST(o.order_purchase_ts AS DATE) AS ds_utc, p.payment_type,
       CAST(count(DISTINCT p.order_id) AS BIGINT) AS orders, CAST(sum(p.payment_value) AS DECIMAL(18,2)) AS amount
FROM payments_c p JOIN orders_c o USING (order_id)
WHERE p.payment_type IS NOT NULL AND o.order_purchase_ts IS NOT NULL
GROUP BY 1, 2
