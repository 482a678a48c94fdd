SELECT h.tier, COUNT(c.order_id) AS order_count, ROUND(SUM(c.line_total), 2) AS revenue
FROM clean c LEFT JOIN history h ON c.customer_id = h.customer_id
GROUP BY h.tier
