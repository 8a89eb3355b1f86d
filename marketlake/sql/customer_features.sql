-- Per-person features over purchases before 2025-01-01.
,
po AS (
  SELECT o.order_id, c.customer_unique_id, o.order_purchase_ts,
         CASE WHEN o.delivered_customer_ts IS NOT NULL AND o.estimated_delivery_ts IS NOT NULL
              THEN o.delivered_customer_ts > o.estimated_delivery_ts END AS late
  FROM orders_c o JOIN customers_c c USING (customer_id)
  WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_ts IS NOT NULL
    AND o.order_purchase_ts < TIMESTAMP '2025-01-01 00:00:00'
),
spend AS (SELECT order_id, sum(price + freight_value) AS spend FROM order_items_c GROUP BY order_id),
pay AS (
  SELECT order_id, sum(payment_value) AS pay_total,
         sum(CASE WHEN payment_type = 'credit_card' THEN payment_value END) AS cc,
         sum(CASE WHEN payment_type = 'boleto' THEN payment_value END) AS bo,
         sum(CASE WHEN payment_type = 'voucher' THEN payment_value END) AS vo,
         sum(CASE WHEN payment_type = 'debit_card' THEN payment_value END) AS dc
  FROM payments_c GROUP BY order_id
),
pp AS (
  SELECT customer_unique_id, max(order_purchase_ts) AS last_ts, count(*) AS frequency,
         CAST(coalesce(sum(spend), 0) AS DECIMAL(18,2)) AS monetary,
         count_if(late) AS n_late, count(late) AS n_late_base,
         sum(pay_total) AS pay_total, sum(cc) AS cc, sum(bo) AS bo, sum(vo) AS vo, sum(dc) AS dc
  FROM po LEFT JOIN spend USING (order_id) LEFT JOIN pay USING (order_id)
  GROUP BY customer_unique_id
)
SELECT customer_unique_id,
       CAST(date_diff('day', CAST(last_ts AS DATE), DATE '2025-01-01') AS INTEGER) AS recency_days,
       CAST(frequency AS BIGINT) AS frequency, monetary,
       CASE WHEN n_late_base > 0 THEN CAST(n_late AS DOUBLE) / CAST(n_late_base AS DOUBLE) END AS late_share,
       CASE WHEN pay_total <> 0 THEN CAST(coalesce(cc, 0) AS DOUBLE) / CAST(pay_total AS DOUBLE) END AS credit_card_share,
       CASE WHEN pay_total <> 0 THEN CAST(coalesce(bo, 0) AS DOUBLE) / CAST(pay_total AS DOUBLE) END AS boleto_share,
       CASE WHEN pay_total <> 0 THEN CAST(coalesce(vo, 0) AS DOUBLE) / CAST(pay_total AS DOUBLE) END AS voucher_share,
       CASE WHEN pay_total <> 0 THEN CAST(coalesce(dc, 0) AS DOUBLE) / CAST(pay_total AS DOUBLE) END AS debit_card_share
FROM pp
