-- The conformed category_translation table.
SELECT * FROM category_translation_c
