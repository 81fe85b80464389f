-- The ten products with the highest revenue in each category.
WITH p AS (
  SELECT d.category, f.product_id, d.title, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue,
         CAST(sum(f.quantity) AS BIGINT) AS units
  FROM order_fact f JOIN product_dim d ON f.product_id = d.product_id
  GROUP BY d.category, f.product_id, d.title
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY revenue DESC NULLS LAST, product_id)
                 AS INTEGER) AS rank
  FROM p
)
SELECT category, rank, product_id, title, revenue, units FROM r WHERE rank <= 10
