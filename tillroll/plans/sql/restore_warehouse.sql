-- The product dimension as it stood at the start of October 2024.
WITH t AS (SELECT TIMESTAMP '2024-10-01 00:00:00' AS as_of),
ranked AS (
  SELECT product_id, price, rating_score,
         row_number() OVER (PARTITION BY product_id ORDER BY loaded_at <= as_of DESC,
                            CASE WHEN loaded_at <= as_of THEN loaded_at END DESC,
                            CASE WHEN loaded_at <= as_of THEN version_id END DESC,
                            loaded_at, version_id) AS place
  FROM product_dim_history, t
)
SELECT p.product_id, p.title, p.category, CASE WHEN v.place = 1 THEN v.price ELSE p.price END AS price, p.price_bucket,
       CASE WHEN v.place = 1 THEN v.rating_score ELSE p.rating_score END AS rating_score, p.rating_count, p.high_rated, p.created_at
FROM product_dim p CROSS JOIN t LEFT JOIN ranked v ON v.product_id = p.product_id AND v.place = 1
WHERE p.created_at <= as_of OR p.product_id IN (SELECT product_id FROM order_fact WHERE created_at <= as_of AND product_id IS NOT NULL)
