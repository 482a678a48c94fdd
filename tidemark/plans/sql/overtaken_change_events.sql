SELECT e.customer_id, e.sequence_num, e.operation, e.landed_at, COUNT(*) AS overtaken
FROM (SELECT customer_id, sequence_num, MIN(landed_at) AS landed_at,
             ARG_MIN(operation, landed_at) AS operation
      FROM customers_cdf GROUP BY customer_id, sequence_num) e
JOIN (SELECT customer_id, sequence_num, MIN(landed_at) AS landed_at
      FROM customers_cdf GROUP BY customer_id, sequence_num) o
  ON e.customer_id = o.customer_id AND o.sequence_num > e.sequence_num
 AND o.landed_at < e.landed_at
GROUP BY e.customer_id, e.sequence_num, e.operation, e.landed_at
