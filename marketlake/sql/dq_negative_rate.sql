-- Percent of conformed items with a negative price or freight.
,
m AS (SELECT CASE WHEN count(*) > 0 THEN 100.0 * CAST(coalesce(count_if(price < 0 OR freight_value < 0), 0) AS DOUBLE) / CAST(count(*) AS DOUBLE) END AS a FROM order_items_c)
SELECT 'neg_price_rate' AS check_name, 'ods.order_items' AS table_name, 'soft' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'negative price/freight' AS details
FROM m
