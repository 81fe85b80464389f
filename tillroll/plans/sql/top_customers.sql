-- The twenty customers with the highest revenue and their share of all revenue.
WITH u AS (
  SELECT user_id, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n_lines
  FROM order_fact WHERE user_id IS NOT NULL GROUP BY user_id
), t AS (SELECT sum(total_amount) AS total FROM order_fact),
r AS (
  SELECT *, CAST(row_number() OVER (ORDER BY revenue DESC NULLS LAST, user_id) AS INTEGER) AS rank FROM u
)
SELECT r.rank, r.user_id, d.username, d.city, r.revenue, r.n_lines,
       CASE WHEN t.total <> 0 THEN CAST(r.revenue AS DOUBLE) / CAST(t.total AS DOUBLE) END AS share
FROM r CROSS JOIN t LEFT JOIN user_dim d ON r.user_id = d.user_id
WHERE r.rank <= 20
