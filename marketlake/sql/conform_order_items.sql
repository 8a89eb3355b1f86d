-- The conformed order_items table.
SELECT * FROM order_items_c
