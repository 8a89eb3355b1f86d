-- Percent of customer zip prefixes that are not five digits.
,
m AS (SELECT CASE WHEN count(*) > 0 THEN 100.0 * CAST(count_if(NOT regexp_full_match(customer_zip_code_prefix, '[0-9]{5}')) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS a FROM customers_c WHERE customer_zip_code_prefix IS NOT NULL)
SELECT 'pattern_customer_zip' AS check_name, 'ods.customers' AS table_name, 'soft' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'zip prefix not five digits' AS details
FROM m
