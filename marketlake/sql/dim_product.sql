-- Products with the English category name, falling back to the source name.
SELECT p.product_id, p.product_category_name,
       coalesce(t.product_category_name_english, p.product_category_name) AS category_english,
       p.product_name_length, p.product_description_length, p.product_photos_qty, p.product_weight_g,
       p.product_length_cm, p.product_height_cm, p.product_width_cm
FROM products_c p LEFT JOIN category_translation_c t ON t.product_category_name = p.product_category_name
