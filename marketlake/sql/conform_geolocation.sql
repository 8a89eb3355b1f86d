-- The conformed geolocation table.
SELECT * FROM geolocation_c
