-- Whole-cart figures per stored cart.
SELECT cart_id, min(user_id) AS user_id, count(*) AS n_lines, count(DISTINCT product_id) AS n_products,
       CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS DECIMAL(22,2)) AS cart_value,
       min(order_date) AS order_date, count(DISTINCT CAST(created_at AS DATE)) AS n_loads
FROM order_fact WHERE cart_id IS NOT NULL GROUP BY cart_id
