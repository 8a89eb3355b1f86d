-- Orphan child rows per foreign key of the conformed tables; NULL keys pass.
SELECT 'orders.customer_id->customers' AS relation, count(*) AS orphans FROM orders_c c
  WHERE c.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_c p WHERE p.customer_id = c.customer_id)
UNION ALL SELECT 'order_items.order_id->orders', count(*) FROM order_items_c c
  WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_c p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'payments.order_id->orders', count(*) FROM payments_c c
  WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_c p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'reviews.order_id->orders', count(*) FROM reviews_c c
  WHERE c.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM orders_c p WHERE p.order_id = c.order_id)
UNION ALL SELECT 'order_items.product_id->products', count(*) FROM order_items_c c
  WHERE c.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM products_c p WHERE p.product_id = c.product_id)
UNION ALL SELECT 'order_items.seller_id->sellers', count(*) FROM order_items_c c
  WHERE c.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM sellers_c p WHERE p.seller_id = c.seller_id)
