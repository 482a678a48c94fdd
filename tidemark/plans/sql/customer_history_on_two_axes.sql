, first_landed AS (
    SELECT customer_id, tier, city, operation, sequence_num, MIN(landed_at) AS landed_at
    FROM customers_cdf GROUP BY ALL
),
-- Each later event may end a version from the moment both are known.
candidates AS (
    SELECT a.customer_id, a.sequence_num, GREATEST(a.landed_at, b.landed_at) AS known,
           MIN(b.sequence_num) AS ends_at
    FROM first_landed a JOIN first_landed b
      ON a.customer_id = b.customer_id AND a.sequence_num < b.sequence_num
    GROUP BY ALL
    UNION ALL
    SELECT customer_id, sequence_num, landed_at, NULL FROM first_landed
),
ends AS (
    SELECT customer_id, sequence_num, known,
           MIN(MIN(ends_at)) OVER (PARTITION BY customer_id, sequence_num ORDER BY known) AS ends_at
    FROM candidates GROUP BY customer_id, sequence_num, known
),
changed AS (
    SELECT * FROM ends
    WINDOW w AS (PARTITION BY customer_id, sequence_num ORDER BY known)
    QUALIFY ROW_NUMBER() OVER w = 1 OR ends_at IS DISTINCT FROM LAG(ends_at) OVER w
)
SELECT customer_id, tier, city, sequence_num AS __START_AT, ends_at AS __END_AT, known AS known_from,
       LEAD(known) OVER (PARTITION BY customer_id, sequence_num ORDER BY known) AS known_until
FROM changed JOIN first_landed USING (customer_id, sequence_num)
WHERE operation IS DISTINCT FROM 'DELETE'
