SELECT tier, order_count, revenue,
       CAST(ROW_NUMBER() OVER (ORDER BY tier ASC NULLS FIRST) AS INTEGER) AS position
FROM (
    SELECT r.tier, COUNT(c.order_id) AS order_count, ROUND(SUM(c.line_total), 2) AS revenue
    FROM clean c LEFT JOIN current_rows r ON c.customer_id = r.customer_id
    GROUP BY r.tier
) gold
