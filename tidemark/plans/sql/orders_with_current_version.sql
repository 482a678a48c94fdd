SELECT c.order_id, c.customer_id, c.quantity, c.unit_price, c.line_total, r.tier, r.city
FROM clean c LEFT JOIN current_rows r ON c.customer_id = r.customer_id
