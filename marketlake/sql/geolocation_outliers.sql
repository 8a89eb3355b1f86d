-- Zip prefixes with map points more than one degree outside the country's bounding box.
SELECT zip_code_prefix, count(*) AS points,
       count_if(lat < -34.75 OR lat > 6.27 OR lng < -74.99 OR lng > -27.84) AS outliers,
       100.0 * count_if(lat < -34.75 OR lat > 6.27 OR lng < -74.99 OR lng > -27.84) / count(*) AS outlier_pct
FROM geolocation_c GROUP BY zip_code_prefix HAVING outliers > 0
