-- Sellers with md5 key and the mean point of their exact zip prefix.
,
pts AS (SELECT zip_code_prefix, avg(CAST(lat AS DOUBLE)) AS lat, avg(CAST(lng AS DOUBLE)) AS lng FROM geolocation_c GROUP BY 1)
SELECT md5(seller_id) AS seller_key, seller_id, seller_zip_code_prefix, seller_city, seller_state, p.lat, p.lng
FROM sellers_c s LEFT JOIN pts p ON p.zip_code_prefix = s.seller_zip_code_prefix
