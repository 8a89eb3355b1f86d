-- Orders whose payments differ from their billed total by more than ten percent.
,
billed AS (SELECT order_id, sum(price + freight_value) AS billed FROM order_items_c GROUP BY order_id),
paid AS (SELECT order_id, sum(payment_value) AS paid FROM payments_c GROUP BY order_id),
j AS (
  SELECT o.order_id, CAST(b.billed AS DECIMAL(18,2)) AS billed, CAST(coalesce(p.paid, 0) AS DECIMAL(18,2)) AS paid
  FROM orders_c o JOIN billed b USING (order_id) LEFT JOIN paid p USING (order_id)
  WHERE b.billed IS NOT NULL AND b.billed > 0
)
SELECT order_id, billed, paid, 100.0 * CAST(abs(paid - billed) AS DOUBLE) / CAST(billed AS DOUBLE) AS error_pct
FROM j WHERE abs(paid - billed) * 100 > billed * 10
