SELECT tier, COUNT(*) AS customers FROM current_rows GROUP BY tier
