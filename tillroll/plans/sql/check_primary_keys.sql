-- Key values that are null or repeated, per table.
SELECT 'products' AS table_name, id AS key_value, count(*) AS n_rows FROM products GROUP BY id
  HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'users', id, count(*) FROM users GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'carts', id, count(*) FROM carts GROUP BY id HAVING id IS NULL OR count(*) > 1
UNION ALL SELECT 'product_dim', product_id, count(*) FROM product_dim GROUP BY product_id
  HAVING product_id IS NULL OR count(*) > 1
UNION ALL SELECT 'user_dim', user_id, count(*) FROM user_dim GROUP BY user_id
  HAVING user_id IS NULL OR count(*) > 1
UNION ALL SELECT 'order_fact', order_id, count(*) FROM order_fact GROUP BY order_id
  HAVING order_id IS NULL OR count(*) > 1
