-- Cohort cells with the historical retention value (persons over the same persons).
,
po AS (
  SELECT c.customer_unique_id AS person, strftime(CAST(o.order_purchase_ts AS DATE), '%Y-%m') AS month
  FROM orders_c o JOIN customers_c c USING (customer_id)
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_ts IS NOT NULL
),
coh AS (SELECT person, min(month) AS cohort_month FROM po GROUP BY person),
cells AS (
  SELECT cohort_month, month AS active_month, count(DISTINCT person) AS persons
  FROM po JOIN coh USING (person) GROUP BY cohort_month, month
)
SELECT DATE '2025-01-01' AS ds_utc, cohort_month, active_month,
       CAST(persons AS DOUBLE) / CAST(persons AS DOUBLE) AS retention
FROM cells
