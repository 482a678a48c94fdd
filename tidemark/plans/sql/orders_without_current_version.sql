SELECT c.customer_id, COUNT(*) AS orders, ROUND(SUM(c.line_total), 2) AS revenue,
       CASE WHEN c.customer_id IN (SELECT customer_id FROM events) THEN 'deleted'
            ELSE 'unknown' END AS reason
FROM clean c
WHERE c.customer_id NOT IN (SELECT customer_id FROM current_rows)
GROUP BY c.customer_id
