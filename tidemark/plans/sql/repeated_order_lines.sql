SELECT order_id, customer_id, quantity, unit_price, order_seq, landed_at, COUNT(*) AS copies
FROM orders_source
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY ALL
HAVING COUNT(*) > 1
