-- Dense ids after the largest stored order id, in (cart_src_pos, item_pos) order.
SELECT cart_src_pos, item_pos,
       (SELECT coalesce(max(order_id), 0) FROM order_fact)
         + row_number() OVER (ORDER BY cart_src_pos, item_pos) AS order_id
FROM @include(build_order_lines)
