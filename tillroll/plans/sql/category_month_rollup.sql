-- Revenue by category and month with category subtotals and a grand total.
WITH j AS (
  SELECT p.category, strftime(f.order_date, '%Y-%m') AS order_month, f.total_amount
  FROM order_fact f JOIN product_dim p ON f.product_id = p.product_id
)
SELECT CASE grouping(category, order_month) WHEN 0 THEN 'detail' WHEN 1 THEN 'category'
            ELSE 'total' END AS level,
       category, order_month, count(*) AS n_lines, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM j GROUP BY ROLLUP (category, order_month)
