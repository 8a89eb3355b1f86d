-- The conformed products table.
SELECT * FROM products_c
