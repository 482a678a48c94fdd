, days AS (
    SELECT CAST(landed_at AS DATE) AS refresh_day FROM orders_source
    UNION
    SELECT CAST(landed_at AS DATE) FROM customers_cdf
),
known AS (
    SELECT d.refresh_day, e.customer_id, e.tier, e.operation
    FROM days d JOIN customers_cdf e ON CAST(e.landed_at AS DATE) <= d.refresh_day
    QUALIFY ROW_NUMBER() OVER (PARTITION BY d.refresh_day, e.customer_id
                               ORDER BY e.sequence_num DESC) = 1
),
landed AS (
    SELECT customer_id, CAST(landed_at AS DATE) AS landed_on, COUNT(*) AS n,
           SUM(CASE WHEN quantity > 0 THEN quantity * unit_price END) AS amount
    FROM orders_source WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY ALL
)
SELECT d.refresh_day, k.tier, CAST(SUM(o.n) AS BIGINT) AS order_count,
       CAST(ROUND(SUM(o.amount), 2) AS DOUBLE) AS revenue
FROM days d JOIN landed o ON o.landed_on <= d.refresh_day
LEFT JOIN known k ON k.refresh_day = d.refresh_day AND k.customer_id = o.customer_id
                 AND k.operation IS DISTINCT FROM 'DELETE'
GROUP BY d.refresh_day, k.tier
