-- The conformed reviews table.
SELECT * FROM reviews_c
