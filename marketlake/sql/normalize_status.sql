-- Exact status grouping of conformed orders.
SELECT order_id,
       CASE WHEN order_status IN ('delivered', 'shipped', 'canceled') THEN order_status ELSE 'other' END AS status_group
FROM orders_c
