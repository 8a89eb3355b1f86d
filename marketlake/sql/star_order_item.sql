-- Each sold item with the customer and seller address valid when it was bought.
, customer_rows AS (
  SELECT *, row_number() OVER w AS rn, lag(customer_zip_code_prefix) OVER w AS zip0, lag(customer_city) OVER w AS city0, lag(customer_state) OVER w AS state0
  FROM (SELECT DISTINCT * EXCLUDE (_batch_id) FROM customers_raw WHERE customer_id IS NOT NULL)
  WINDOW w AS (PARTITION BY customer_id ORDER BY _ingested_at, customer_unique_id NULLS FIRST, customer_zip_code_prefix NULLS FIRST, customer_city NULLS FIRST, customer_state NULLS FIRST)
),
customer_versions AS (
  SELECT customer_id, customer_state AS state, _ingested_at AS valid_from,
         lead(_ingested_at) OVER (PARTITION BY customer_id ORDER BY _ingested_at, rn) AS valid_to
  FROM customer_rows
  WHERE rn = 1 OR customer_zip_code_prefix IS DISTINCT FROM zip0 OR customer_city IS DISTINCT FROM city0 OR customer_state IS DISTINCT FROM state0
),
seller_rows AS (
  SELECT *, row_number() OVER w AS rn, lag(seller_zip_code_prefix) OVER w AS zip0, lag(seller_city) OVER w AS city0, lag(seller_state) OVER w AS state0
  FROM (SELECT DISTINCT * EXCLUDE (_batch_id) FROM sellers_raw WHERE seller_id IS NOT NULL)
  WINDOW w AS (PARTITION BY seller_id ORDER BY _ingested_at, seller_zip_code_prefix NULLS FIRST, seller_city NULLS FIRST, seller_state NULLS FIRST)
),
seller_versions AS (
  SELECT seller_id, seller_state AS state, _ingested_at AS valid_from,
         lead(_ingested_at) OVER (PARTITION BY seller_id ORDER BY _ingested_at, rn) AS valid_to
  FROM seller_rows
  WHERE rn = 1 OR seller_zip_code_prefix IS DISTINCT FROM zip0 OR seller_city IS DISTINCT FROM city0 OR seller_state IS DISTINCT FROM state0
),
ranked AS (
  SELECT f.order_id, f.order_item_id, CAST(f.order_purchase_ts AS DATE) AS date_key, f.product_id,
         o.customer_id, c.valid_from AS customer_valid_from, c.state AS customer_state,
         f.seller_id, s.valid_from AS seller_valid_from, s.state AS seller_state, f.price, f.freight_value,
         row_number() OVER (PARTITION BY f.order_id, f.order_item_id ORDER BY
           CASE WHEN c.valid_from <= f.order_purchase_ts AND (c.valid_to IS NULL OR f.order_purchase_ts < c.valid_to) THEN 0 ELSE 1 END, c.valid_from,
           CASE WHEN s.valid_from <= f.order_purchase_ts AND (s.valid_to IS NULL OR f.order_purchase_ts < s.valid_to) THEN 0 ELSE 1 END, s.valid_from) AS pick
  FROM fact f JOIN orders_c o USING (order_id)
  LEFT JOIN customer_versions c ON c.customer_id = o.customer_id AND c.valid_from IS DISTINCT FROM c.valid_to
  LEFT JOIN seller_versions s ON s.seller_id = f.seller_id AND s.valid_from IS DISTINCT FROM s.valid_to
)
SELECT * EXCLUDE (pick) FROM ranked WHERE pick = 1
