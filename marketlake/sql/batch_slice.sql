-- Raw orders of the load whose ingest date is 2024-11-30.
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_approved_at,
       order_delivered_carrier_date, order_delivered_customer_date, order_estimated_delivery_date, _batch_id,
       _ingested_at AT TIME ZONE 'UTC' AS _ingested_at
FROM orders_raw WHERE CAST(_ingested_at AT TIME ZONE 'UTC' AS DATE) = DATE '2024-11-30'
