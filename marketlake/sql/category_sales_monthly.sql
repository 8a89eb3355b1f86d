-- Monthly sales per product category, with the share of the month's revenue.
, sold AS (
  SELECT strftime(f.order_purchase_ts, '%Y-%m') AS month,
         coalesce(t.product_category_name_english, p.product_category_name) AS category,
         f.order_id, f.price + f.freight_value AS line, f.review_score
  FROM fact f LEFT JOIN products_c p USING (product_id)
  LEFT JOIN category_translation_c t ON t.product_category_name = p.product_category_name
  WHERE f.order_purchase_ts IS NOT NULL
)
SELECT month, category, count(DISTINCT order_id) AS orders, count(*) AS items,
       CAST(sum(line) AS DECIMAL(18,2)) AS revenue,
       CAST(sum(line) AS DOUBLE) / nullif(CAST(sum(sum(line)) OVER (PARTITION BY month) AS DOUBLE), 0) AS revenue_share,
       avg(review_score) AS avg_review
FROM sold GROUP BY month, category
