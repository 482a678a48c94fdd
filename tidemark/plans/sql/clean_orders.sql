SELECT order_id, customer_id, quantity, unit_price, line_total FROM clean
