SELECT customer_id, tier, city, __START_AT, __END_AT FROM history
WHERE __START_AT <= 1500000000 AND (__END_AT IS NULL OR 1500000000 < __END_AT)
