SELECT customer_id, sequence_num,
       CASE WHEN customer_id IS NULL OR sequence_num IS NULL THEN COUNT(*)
            ELSE COUNT(DISTINCT (tier, city, operation)) END AS variants
FROM customers_cdf
GROUP BY customer_id, sequence_num
HAVING customer_id IS NULL OR sequence_num IS NULL
    OR COUNT(DISTINCT (tier, city, operation)) > 1
