SELECT tier, COUNT(*) AS order_count, ROUND(SUM(line_total), 2) AS revenue
FROM as_of GROUP BY tier
