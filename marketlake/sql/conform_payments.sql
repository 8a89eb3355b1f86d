-- The conformed payments table.
SELECT * FROM payments_c
