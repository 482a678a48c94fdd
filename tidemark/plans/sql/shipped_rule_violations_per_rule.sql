SELECT q.rule_name, q.policy,
       CASE q.rule_name
           WHEN 'has_order_id' THEN (SELECT COUNT(*) FROM lines WHERE order_id IS NULL)
           WHEN 'has_customer_id' THEN (SELECT COUNT(*) FROM lines WHERE customer_id IS NULL)
           WHEN 'positive_quantity' THEN (SELECT COUNT(*) FROM lines
                                          WHERE NOT COALESCE(quantity > 0, FALSE))
           WHEN 'has_unit_price' THEN (SELECT COUNT(*) FROM lines WHERE unit_price IS NULL)
       END AS violations,
       (SELECT COUNT(*) FROM lines) AS rows
FROM quality_rules q WHERE q.dataset = 'orders_clean'
