-- Latest raw order row per order id, as text.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, _batch_id,
       _ingested_at AT TIME ZONE 'UTC' AS _ingested_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY _ingested_at DESC, order_id DESC NULLS LAST,
         customer_id DESC NULLS LAST, order_status DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
         order_approved_at DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
         order_delivered_customer_date DESC NULLS LAST, order_estimated_delivery_date DESC NULLS LAST,
         _batch_id DESC NULLS LAST) AS rn
  FROM orders_raw WHERE order_id IS NOT NULL) WHERE rn = 1
