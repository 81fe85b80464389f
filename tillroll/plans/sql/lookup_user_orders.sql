-- One customer's stored lines in June 2024 with product title and category.
SELECT f.*, p.title, p.category
FROM order_fact f LEFT JOIN product_dim p ON f.product_id = p.product_id
WHERE f.user_id = 1 AND f.order_date BETWEEN DATE '2024-06-01' AND DATE '2024-06-30'
