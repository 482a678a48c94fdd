SELECT a.customer_id, 'overlap' AS "check", a.__START_AT
FROM history a JOIN history b
  ON a.customer_id = b.customer_id AND a.__START_AT IS DISTINCT FROM b.__START_AT
 AND a.__START_AT < COALESCE(b.__END_AT, 9223372036854775807)
 AND b.__START_AT < COALESCE(a.__END_AT, 9223372036854775807)
 AND (a.__END_AT IS NULL OR a.__END_AT > a.__START_AT)
 AND (b.__END_AT IS NULL OR b.__END_AT > b.__START_AT)
UNION ALL
SELECT customer_id, 'many_open', __START_AT FROM history
WHERE __END_AT IS NULL
  AND customer_id IN (SELECT customer_id FROM history WHERE __END_AT IS NULL
                      GROUP BY customer_id HAVING COUNT(*) > 1)
UNION ALL
SELECT customer_id, 'bad_bounds', __START_AT FROM history WHERE __END_AT <= __START_AT
UNION ALL
SELECT customer_id, 'null_start', __START_AT FROM history WHERE __START_AT IS NULL
