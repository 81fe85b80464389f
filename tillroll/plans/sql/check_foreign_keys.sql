-- Stored facts whose user or product is missing from its dimension.
SELECT order_id, 'user_id' AS column_name, user_id AS value FROM order_fact f
WHERE user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM user_dim u WHERE u.user_id = f.user_id)
UNION ALL
SELECT order_id, 'product_id', product_id FROM order_fact f
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM product_dim p WHERE p.product_id = f.product_id)
