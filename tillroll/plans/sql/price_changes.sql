-- Stored products whose price differs from today's latest non-missing price.
WITH latest AS (
  SELECT id, CASE WHEN NOT isnan(price) THEN price END AS price
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos DESC) AS rn FROM products)
  WHERE rn = 1
), today AS (
  SELECT id AS product_id, CAST(round(CAST(price AS DECIMAL(38,10)), 2) AS DECIMAL(18,2)) AS new_price
  FROM latest WHERE price IS NOT NULL
)
SELECT d.product_id, d.price AS old_price, t.new_price,
       CASE WHEN d.price <> 0 THEN 100.0 * CAST(t.new_price - d.price AS DOUBLE) / CAST(d.price AS DOUBLE) END
         AS change_pct
FROM product_dim d JOIN today t ON d.product_id = t.product_id
WHERE d.price IS DISTINCT FROM t.new_price
