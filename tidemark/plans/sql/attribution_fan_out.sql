SELECT clean_orders, current_attributed, all_versions_attributed, as_of_attributed,
       current_attributed = clean_orders AS current_matches,
       all_versions_attributed = clean_orders AS all_versions_matches
FROM (
    SELECT (SELECT COUNT(*) FROM clean) AS clean_orders,
           (SELECT COUNT(c.order_id) FROM clean c
              LEFT JOIN current_rows r ON c.customer_id = r.customer_id) AS current_attributed,
           (SELECT COUNT(c.order_id) FROM clean c
              LEFT JOIN history h ON c.customer_id = h.customer_id) AS all_versions_attributed,
           (SELECT COUNT(*) FROM as_of) AS as_of_attributed
) totals
