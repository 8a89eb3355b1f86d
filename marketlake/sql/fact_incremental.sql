-- Fact rows of orders purchased on 2024-11-29.
SELECT * FROM fact WHERE CAST(order_purchase_ts AS DATE) = DATE '2024-11-29'
