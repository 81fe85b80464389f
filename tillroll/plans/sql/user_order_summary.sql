-- Per-customer purchase history with the customer's city.
SELECT f.user_id, u.city, count(*) AS n_lines, count(DISTINCT f.cart_id) AS n_carts,
       CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date
FROM order_fact f LEFT JOIN user_dim u ON f.user_id = u.user_id
WHERE f.user_id IS NOT NULL
GROUP BY f.user_id, u.city
