-- Raw rows past the drop filter breaking each row rule; a failed cast counts as NULL.
SELECT 'orders_raw' AS table_name, 'not_null:customer_id' AS rule, count_if(customer_id IS NULL) AS violations FROM orders_t
UNION ALL SELECT 'orders_raw', 'not_null:order_status', count_if(order_status IS NULL) FROM orders_t
UNION ALL SELECT 'payments_raw', 'not_null:payment_value', count_if(t_payment_value IS NULL) FROM payments_t
UNION ALL SELECT 'payments_raw', 'check:payment_value', count_if(t_payment_value < 0) FROM payments_t
UNION ALL SELECT 'reviews_raw', 'check:review_score', count_if(t_review_score < 1 OR t_review_score > 5) FROM reviews_t
UNION ALL SELECT 'products_raw', 'check:product_weight_g', count_if(t_product_weight_g < 0) FROM products_t
UNION ALL SELECT 'products_raw', 'check:product_length_cm', count_if(t_product_length_cm < 0) FROM products_t
UNION ALL SELECT 'products_raw', 'check:product_height_cm', count_if(t_product_height_cm < 0) FROM products_t
UNION ALL SELECT 'products_raw', 'check:product_width_cm', count_if(t_product_width_cm < 0) FROM products_t
UNION ALL SELECT 'sellers_raw', 'length:seller_state', count_if(length(seller_state) > 2) FROM sellers_t
UNION ALL SELECT 'geolocation_raw', 'not_null:geolocation_lat', count_if(t_geolocation_lat IS NULL) FROM geolocation_t
UNION ALL SELECT 'geolocation_raw', 'not_null:geolocation_lng', count_if(t_geolocation_lng IS NULL) FROM geolocation_t
UNION ALL SELECT 'geolocation_raw', 'length:geolocation_state', count_if(length(geolocation_state) > 2) FROM geolocation_t
