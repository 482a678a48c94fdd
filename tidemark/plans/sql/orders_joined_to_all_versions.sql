SELECT c.order_id, c.customer_id, c.quantity, c.unit_price, c.line_total,
       h.tier, h.city, h.__START_AT, h.__END_AT
FROM clean c LEFT JOIN history h ON c.customer_id = h.customer_id
