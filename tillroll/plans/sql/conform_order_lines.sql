-- Each order line coerced to the fact money type, with the first reason it is refused.
SELECT cart_src_pos, item_pos,
       CASE WHEN abs(round(unit_price, 2)) < 100000000 THEN CAST(round(unit_price, 2) AS DECIMAL(10,2)) END
         AS unit_price,
       CASE WHEN abs(round(total_amount, 2)) < 100000000 THEN CAST(round(total_amount, 2) AS DECIMAL(10,2)) END
         AS total_amount,
       order_date,
       CASE WHEN user_id IS NULL THEN 'null_user'
            WHEN NOT EXISTS (SELECT 1 FROM users u WHERE u.id = l.user_id) THEN 'unknown_user'
            WHEN quantity IS NULL THEN 'null_quantity'
            WHEN unit_price IS NULL THEN 'null_price'
            WHEN order_date IS NULL THEN 'bad_date'
            WHEN abs(round(total_amount, 2)) >= 100000000 THEN 'amount_overflow' END AS reject_reason
FROM @include(build_order_lines) l
