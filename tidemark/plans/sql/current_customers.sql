SELECT customer_id, tier, city, __START_AT FROM current_rows
