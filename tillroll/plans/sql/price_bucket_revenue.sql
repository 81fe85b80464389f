-- Revenue and units by the stored price bucket.
SELECT p.price_bucket, count(DISTINCT f.product_id) AS n_products, count(*) AS n_lines,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM order_fact f JOIN product_dim p ON f.product_id = p.product_id
GROUP BY p.price_bucket
