SELECT a.tier AS placed_tier, r.tier AS current_tier, COUNT(*) AS order_count,
       ROUND(SUM(a.line_total), 2) AS revenue
FROM as_of a LEFT JOIN current_rows r ON a.customer_id = r.customer_id
GROUP BY a.tier, r.tier
