-- The conformed sellers table.
SELECT * FROM sellers_c
