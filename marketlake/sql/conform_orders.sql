-- The conformed orders table.
SELECT * FROM orders_c
