, first_landed AS (
    SELECT order_seq, MIN(landed_at) AS landed FROM orders_source
    WHERE order_id IS NOT NULL AND customer_id IS NOT NULL GROUP BY order_seq
),
overtaken AS (
    SELECT order_seq, MIN(landed) OVER (ORDER BY order_seq DESC
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS overtaken_at
    FROM first_landed
),
deliveries AS (
    SELECT order_id, order_seq, landed_at, COUNT(*) AS lines,
           ROUND(SUM(CASE WHEN quantity > 0 THEN quantity * unit_price END), 2)::DOUBLE AS revenue
    FROM orders_source WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY order_id, order_seq, landed_at
)
SELECT order_id, order_seq, landed_at, overtaken_at,
       EPOCH_US(landed_at) - EPOCH_US(overtaken_at) AS late_microseconds, lines, revenue
FROM deliveries JOIN overtaken USING (order_seq)
WHERE landed_at > overtaken_at
