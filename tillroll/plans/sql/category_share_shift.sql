-- Each category's share of monthly revenue and its change against the previous calendar month.
WITH pm AS (
  SELECT product_id, strftime(order_date, '%Y-%m') AS order_month, sum(total_amount) AS r
  FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1, 2
), m AS (
  SELECT pm.order_month, d.category, sum(pm.r) AS revenue
  FROM pm LEFT JOIN product_dim d ON d.product_id = pm.product_id GROUP BY 1, 2
), s AS (
  SELECT *,
         CASE WHEN sum(revenue) OVER (PARTITION BY order_month) <> 0
              THEN revenue::DOUBLE / (sum(revenue) OVER (PARTITION BY order_month))::DOUBLE END AS share,
         strftime(strptime(order_month || '-01', '%Y-%m-%d') - INTERVAL 1 MONTH, '%Y-%m') AS prev_month
  FROM m
), months AS (SELECT DISTINCT order_month FROM m),
j AS (
  SELECT s.*, CASE WHEN mo.order_month IS NOT NULL THEN coalesce(p.share, 0) END AS prev_share
  FROM s LEFT JOIN months mo ON mo.order_month = s.prev_month
         LEFT JOIN s p ON p.order_month = s.prev_month AND p.category IS NOT DISTINCT FROM s.category
)
SELECT order_month, category, CAST(revenue AS DECIMAL(22,2)) AS revenue, share, prev_share,
       share - prev_share AS share_change
FROM j
