-- Conformed reviews sharing a non-NULL order id with another review.
SELECT review_id, order_id, reviews_on_order FROM reviews_c
JOIN (SELECT order_id, count(*) AS reviews_on_order FROM reviews_c WHERE order_id IS NOT NULL
      GROUP BY order_id HAVING count(*) > 1) USING (order_id)
