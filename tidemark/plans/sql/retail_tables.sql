-- Typed order lines, clean orders, distinct change events, the type 2 history and
-- its open rows, as the retail stages define them.
WITH lines AS (
    SELECT order_id, customer_id, quantity,
           CAST(unit_price AS DOUBLE) AS unit_price,
           CASE WHEN unit_price IS NOT NULL AND quantity > 0
                THEN quantity * CAST(unit_price AS DOUBLE) END AS line_total,
           order_seq
    FROM orders_source
),
clean AS (
    SELECT * FROM lines WHERE order_id IS NOT NULL AND customer_id IS NOT NULL
),
events AS (
    SELECT DISTINCT customer_id, tier, city, operation, sequence_num FROM customers_cdf
),
linked AS (
    SELECT *, LEAD(sequence_num) OVER (PARTITION BY customer_id ORDER BY sequence_num)
                  AS next_seq
    FROM events
),
history AS (
    SELECT customer_id, tier, city, sequence_num AS __START_AT, next_seq AS __END_AT
    FROM linked WHERE operation IS DISTINCT FROM 'DELETE'
),
current_rows AS (
    SELECT customer_id, tier, city, __START_AT FROM history WHERE __END_AT IS NULL
),
as_of AS (
    SELECT c.order_id, c.customer_id, c.quantity, c.unit_price, c.line_total, c.order_seq,
           h.tier, h.city, h.__START_AT AS version_start
    FROM clean c LEFT JOIN history h
      ON c.customer_id = h.customer_id AND h.__START_AT <= c.order_seq
     AND (h.__END_AT IS NULL OR c.order_seq < h.__END_AT)
)
