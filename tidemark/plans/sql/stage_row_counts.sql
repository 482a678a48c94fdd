SELECT 'orders_source' AS table_name, COUNT(*) AS rows FROM orders_source
UNION ALL SELECT 'customers_cdf', COUNT(*) FROM customers_cdf
UNION ALL SELECT 'orders_raw', COUNT(*) FROM orders_source
UNION ALL SELECT 'orders_clean', COUNT(*) FROM clean
UNION ALL SELECT 'customers_history', COUNT(*) FROM history
UNION ALL SELECT 'customers_current', COUNT(*) FROM current_rows
UNION ALL SELECT 'orders_curated', COUNT(*) FROM (
    SELECT r.tier FROM clean c LEFT JOIN current_rows r ON c.customer_id = r.customer_id
    GROUP BY r.tier) gold
