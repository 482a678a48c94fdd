SELECT order_id, customer_id, quantity, unit_price, line_total, order_seq FROM clean
