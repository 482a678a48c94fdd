SELECT order_id, customer_id, quantity, unit_price, order_seq, landed_at FROM orders_source
