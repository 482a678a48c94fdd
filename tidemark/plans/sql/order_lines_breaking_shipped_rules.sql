SELECT * FROM (
    SELECT order_id, customer_id, quantity, unit_price, line_total, order_seq,
           LIST_SORT(LIST_FILTER([
               CASE WHEN customer_id IS NULL THEN 'has_customer_id' END,
               CASE WHEN order_id IS NULL THEN 'has_order_id' END,
               CASE WHEN unit_price IS NULL THEN 'has_unit_price' END,
               CASE WHEN NOT COALESCE(quantity > 0, FALSE) THEN 'positive_quantity' END
           ], lambda x: x IS NOT NULL)) AS broken_rules
    FROM lines
) flagged
WHERE LEN(broken_rules) > 0
