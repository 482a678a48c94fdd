SELECT a.tier AS from_tier, b.tier AS to_tier, COUNT(*) AS moves,
       COUNT(DISTINCT a.customer_id) AS customers
FROM history a JOIN history b
  ON a.customer_id = b.customer_id AND b.__START_AT = a.__END_AT
GROUP BY a.tier, b.tier
