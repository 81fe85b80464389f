-- Priced order lines: one per cart item whose product id is in the snapshot,
-- priced from that id's first snapshot row (smallest src_pos).
WITH lookup AS (
  SELECT id AS product_id, category, price
  FROM (SELECT id, category, price,
               row_number() OVER (PARTITION BY id ORDER BY src_pos) AS rn
        FROM products)
  WHERE rn = 1
), items AS (
  SELECT src_pos AS cart_src_pos, id AS cart_id, userId AS user_id, date, products,
         generate_subscripts(products, 1) AS i
  FROM carts
), priced AS (
  SELECT cart_src_pos, CAST(i - 1 AS INTEGER) AS item_pos, cart_id, user_id,
         products[i].productId AS product_id, products[i].quantity AS quantity, date
  FROM items
)
SELECT p.cart_src_pos, p.item_pos, p.cart_id, p.user_id, p.product_id, l.category, p.quantity,
       CASE WHEN isnan(l.price) OR isinf(l.price) THEN NULL
            ELSE CAST(l.price AS DECIMAL(18,6)) END AS unit_price,
       CAST(CASE WHEN isnan(l.price) OR isinf(l.price) THEN NULL
                 ELSE CAST(l.price AS DECIMAL(18,6)) END * p.quantity AS DECIMAL(18,6)) AS total_amount,
       CASE WHEN regexp_full_match(substr(p.date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(p.date, 1, 10) AS DATE) END AS order_date
FROM priced p JOIN lookup l ON p.product_id = l.product_id
