-- Conformed reviews with a missing score or one outside 1..5.
,
m AS (SELECT count_if(review_score IS NULL OR review_score NOT BETWEEN 1 AND 5) AS a FROM reviews_c)
SELECT 'reviews_score_range' AS check_name, 'ods.reviews' AS table_name, 'hard' AS level,
       CASE WHEN a <= 0 THEN 'pass' ELSE 'fail' END AS status,
       CAST(a AS DOUBLE) AS actual, CAST(0 AS DOUBLE) AS threshold, 'score not in [1,5]' AS details
FROM m
