SELECT payment_id, order_id, attempted_at, status, amount FROM payments
WHERE order_id NOT IN (SELECT order_id FROM order_feed WHERE order_id IS NOT NULL)
