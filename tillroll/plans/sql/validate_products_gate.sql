-- Whether the product snapshot may enter the run.
WITH c AS (
  SELECT count(*) AS n_rows,
         CAST(count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE title IS NULL)
              + count(*) FILTER (WHERE price IS NULL OR isnan(price))
              + count(*) FILTER (WHERE description IS NULL) + count(*) FILTER (WHERE category IS NULL)
              + count(*) FILTER (WHERE image IS NULL) + count(*) FILTER (WHERE rating IS NULL) AS BIGINT)
           AS null_cells
  FROM products
)
SELECT n_rows, null_cells, n_rows > 0 AS non_empty, null_cells < 0.1 * n_rows AS within_budget,
       n_rows > 0 AND null_cells < 0.1 * n_rows AS passed
FROM c
