-- Units of each order line that the product's stock still covers, first come first served.
WITH lines AS (SELECT * FROM @include(build_order_lines)),
counted AS (
  SELECT *, greatest(coalesce(quantity, 0), 0) AS asked,
         CAST('0x' || substr(md5('42:' || product_id), 1, 8) AS BIGINT) % 200 + 1 AS stock
  FROM lines
  WHERE (cart_id, cart_src_pos) IN (SELECT (cart_id, min(cart_src_pos)) FROM lines GROUP BY cart_id)
), running AS (
  SELECT *, coalesce(sum(asked) OVER (PARTITION BY product_id ORDER BY cart_src_pos, item_pos
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM counted
)
SELECT cart_src_pos, item_pos, cart_id, product_id, quantity,
       CAST(greatest(least(asked, stock - earlier), 0) AS INTEGER) AS delivered,
       CAST(asked - greatest(least(asked, stock - earlier), 0) AS INTEGER) AS missing
FROM running
