-- The conformed customers table.
SELECT * FROM customers_c
