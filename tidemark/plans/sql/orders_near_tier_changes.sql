SELECT c.customer_id, c.changed_at, c.from_tier, c.to_tier,
       COUNT(o.order_seq) FILTER (o.order_seq < c.changed_at) AS lines_before,
       COUNT(o.order_seq) FILTER (o.order_seq >= c.changed_at) AS lines_after,
       CAST(ROUND(SUM(CAST(o.line_total AS DECIMAL(38, 6))) FILTER (o.order_seq < c.changed_at), 2)
            AS DOUBLE) AS revenue_before,
       CAST(ROUND(SUM(CAST(o.line_total AS DECIMAL(38, 6))) FILTER (o.order_seq >= c.changed_at), 2)
            AS DOUBLE) AS revenue_after
FROM (
    SELECT n.customer_id, n.__START_AT AS changed_at, p.tier AS from_tier, n.tier AS to_tier
    FROM history n JOIN history p ON p.customer_id = n.customer_id AND p.__END_AT = n.__START_AT
    WHERE p.tier IS DISTINCT FROM n.tier
) c
LEFT JOIN clean o ON o.customer_id = c.customer_id
    AND o.order_seq >= c.changed_at - 60000000 AND o.order_seq < c.changed_at + 60000000
GROUP BY ALL
