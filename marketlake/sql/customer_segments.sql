-- Persons labelled VIP, Regular or New by distinct orders and spend.
,
po AS (
  SELECT o.order_id, c.customer_unique_id FROM orders_c o JOIN customers_c c USING (customer_id)
  WHERE c.customer_unique_id IS NOT NULL
),
spend AS (SELECT order_id, sum(price + freight_value) AS spend FROM order_items_c GROUP BY order_id),
pp AS (
  SELECT customer_unique_id, count(*) AS orders, CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) AS spend
  FROM po LEFT JOIN spend USING (order_id) GROUP BY customer_unique_id
)
SELECT customer_unique_id, CAST(orders AS BIGINT) AS orders, spend,
       CASE WHEN orders >= 10 OR spend >= 1000 THEN 'VIP'
            WHEN orders >= 3 OR spend >= 200 THEN 'Regular' ELSE 'New' END AS segment
FROM pp
