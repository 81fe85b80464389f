-- Baskets holding each pair of different products, pairs in at least 20 baskets.
WITH basket AS (
    SELECT DISTINCT cart_id, product_id FROM order_fact
    WHERE cart_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS n_carts
FROM basket a JOIN basket b ON a.cart_id = b.cart_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id
HAVING count(*) >= 20
