SELECT customer_id, tier, city, __START_AT, __END_AT FROM history
