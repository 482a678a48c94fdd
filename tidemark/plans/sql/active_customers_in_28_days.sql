, active AS (
    SELECT DISTINCT CAST(o.landed_at AS DATE) AS day, o.customer_id, h.tier
    FROM orders_source o LEFT JOIN history h
      ON o.customer_id = h.customer_id AND h.__START_AT <= o.order_seq
     AND (h.__END_AT IS NULL OR o.order_seq < h.__END_AT)
    WHERE o.order_id IS NOT NULL AND o.customer_id IS NOT NULL
),
days AS (
    SELECT CAST(UNNEST(GENERATE_SERIES(MIN(day), MAX(day), INTERVAL 1 DAY)) AS DATE) AS day FROM active
)
SELECT d.day, a.tier, CAST(COUNT(DISTINCT a.customer_id) AS DOUBLE) AS customers
FROM days d JOIN active a ON a.day <= d.day AND a.day > d.day - 28
GROUP BY d.day, a.tier
