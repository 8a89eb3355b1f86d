-- Merging later loads into earlier ones by key yields the conformed orders over all loads.
SELECT * FROM orders_c
