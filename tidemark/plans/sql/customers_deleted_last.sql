SELECT l.customer_id, l.last_seq AS deleted_at_seq,
       (SELECT COUNT(*) FROM history h WHERE h.customer_id = l.customer_id) AS had_versions
FROM (
    SELECT customer_id, ARG_MAX(operation, sequence_num) AS last_op,
           MAX(sequence_num) AS last_seq
    FROM events GROUP BY customer_id
) l
WHERE l.last_op = 'DELETE'
