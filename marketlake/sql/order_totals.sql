-- Billed total per order: sum of price plus freight over items with both parts.
SELECT order_id, count(*) AS items, CAST(sum(price + freight_value) AS DECIMAL(18,2)) AS total
FROM order_items_c GROUP BY order_id
