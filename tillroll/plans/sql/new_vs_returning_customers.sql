-- Per month, first-month buyers versus returning buyers.
WITH um AS (
  SELECT user_id, strftime(order_date, '%Y-%m') AS order_month, sum(total_amount) AS r
  FROM order_fact WHERE user_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), t AS (SELECT *, order_month = min(order_month) OVER (PARTITION BY user_id) AS is_new FROM um)
SELECT order_month, count(*) FILTER (WHERE is_new) AS n_new, count(*) FILTER (WHERE NOT is_new) AS n_returning,
       CAST(coalesce(sum(r) FILTER (WHERE is_new), 0) AS DECIMAL(22,2)) AS revenue_new,
       CAST(coalesce(sum(r) FILTER (WHERE NOT is_new), 0) AS DECIMAL(22,2)) AS revenue_returning
FROM t GROUP BY order_month
