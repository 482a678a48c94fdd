SELECT customer_id, tier, city, operation, sequence_num, landed_at FROM customers_cdf
