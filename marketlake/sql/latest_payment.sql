-- Payment with the highest sequence per order.
SELECT order_id, payment_sequential, payment_value, payment_type FROM last_payment
