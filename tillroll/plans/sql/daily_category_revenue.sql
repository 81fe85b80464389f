-- Revenue per order date and category over all stored facts.
SELECT f.order_date, p.category, count(*) AS n_lines, CAST(sum(f.quantity) AS BIGINT) AS units,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM order_fact f JOIN product_dim p ON f.product_id = p.product_id
GROUP BY f.order_date, p.category
