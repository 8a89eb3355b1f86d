-- Customers with md5 key and the mean point of their exact zip prefix.
,
pts AS (SELECT zip_code_prefix, avg(CAST(lat AS DOUBLE)) AS lat, avg(CAST(lng AS DOUBLE)) AS lng FROM geolocation_c GROUP BY 1)
SELECT md5(customer_id) AS customer_key, customer_id, customer_unique_id, customer_zip_code_prefix, customer_city,
       customer_state, p.lat, p.lng
FROM customers_c c LEFT JOIN pts p ON p.zip_code_prefix = c.customer_zip_code_prefix
