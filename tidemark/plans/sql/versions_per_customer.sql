SELECT customer_id, COUNT(*) AS versions,
       CAST(MAX(CASE WHEN __END_AT IS NULL THEN 1 ELSE 0 END) AS INTEGER) AS open
FROM history GROUP BY customer_id
