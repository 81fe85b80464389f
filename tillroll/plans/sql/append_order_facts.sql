-- Stored facts plus every accepted line of the batch under new dense ids.
WITH accepted AS (
  SELECT * FROM @include(build_order_lines) l
  WHERE user_id IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
    AND order_date IS NOT NULL
    AND abs(round(total_amount, 2)) < 100000000 AND abs(round(unit_price, 2)) < 100000000
    AND user_id IN (SELECT user_id FROM @include(insert_new_users))
    AND product_id IN (SELECT product_id FROM @include(upsert_product_dim))
    
)
SELECT order_id, cart_id, user_id, product_id, quantity, unit_price, total_amount, order_date,
       created_at
FROM order_fact
UNION ALL
SELECT (SELECT coalesce(max(order_id), 0) FROM order_fact)
         + row_number() OVER (ORDER BY cart_src_pos, item_pos),
       cart_id, user_id, product_id, quantity,
       CAST(round(unit_price, 2) AS DECIMAL(10,2)), CAST(round(total_amount, 2) AS DECIMAL(10,2)),
       order_date, TIMESTAMP '2025-01-02 06:00:00'
FROM accepted
