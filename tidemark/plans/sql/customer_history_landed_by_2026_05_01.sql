SELECT customer_id, tier, city, __START_AT, __END_AT FROM (
    SELECT customer_id, tier, city, sequence_num AS __START_AT,
           LEAD(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num)
               AS __END_AT,
           operation
    FROM (SELECT DISTINCT customer_id, tier, city, operation, sequence_num
          FROM customers_cdf
          WHERE landed_at <= TIMESTAMPTZ '2026-05-01 00:00:00+00') landed
) linked_landed
WHERE operation IS DISTINCT FROM 'DELETE'
