SELECT customer_id, MIN(order_seq) AS burst_start, MAX(order_seq) AS burst_end,
       COUNT(DISTINCT order_id) AS orders, COUNT(*) AS lines,
       CAST(ROUND(SUM(CAST(line_total AS DECIMAL(38, 6))), 2) AS DOUBLE) AS revenue
FROM (
    SELECT *, SUM(CASE WHEN gap <= 8000000 THEN 0 ELSE 1 END) OVER (
                  PARTITION BY customer_id ORDER BY order_seq) AS burst
    FROM (SELECT *, order_seq - LAG(order_seq) OVER (
                        PARTITION BY customer_id ORDER BY order_seq) AS gap FROM clean)
)
GROUP BY customer_id, burst
