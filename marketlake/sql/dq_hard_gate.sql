-- Failed hard checks of the suite run: fk orphans, key duplicates or score range.
,
r AS (
  SELECT 'pk_unique_orders' AS check_name, 'ods.orders' AS table_name,
         CAST((SELECT count(*) FROM (SELECT order_id FROM orders_c GROUP BY order_id HAVING count(*) > 1)) AS DOUBLE) AS a,
         'order_id duplicates' AS details
  UNION ALL
  SELECT 'fk_items_orders', 'ods.order_items',
         CAST((SELECT count(*) FROM order_items_c i WHERE NOT EXISTS (SELECT 1 FROM orders_c o WHERE o.order_id = i.order_id)) AS DOUBLE),
         'items without parent order'
  UNION ALL
  SELECT 'reviews_score_range', 'ods.reviews',
         CAST((SELECT count_if(review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) FROM reviews_c) AS DOUBLE),
         'score not in [1,5]'
)
SELECT check_name, table_name, 'hard' AS level, 'fail' AS status, a AS actual, 0.0 AS threshold, details,
       TIMESTAMP '2025-04-01 00:00:00' AS checked_at
FROM r WHERE NOT (a <= 0)
