-- Customers of each first-purchase month who bought in each later month.
WITH um AS (
  SELECT DISTINCT user_id, strftime(order_date, '%Y-%m') AS order_month
  FROM order_fact WHERE user_id IS NOT NULL AND order_date IS NOT NULL
), c AS (SELECT user_id, min(order_month) AS cohort_month FROM um GROUP BY user_id),
n AS (
  SELECT c.cohort_month, um.order_month, count(*) AS n_customers
  FROM um JOIN c USING (user_id) GROUP BY 1, 2
)
SELECT n.cohort_month, n.order_month,
       CAST(date_diff('month', strptime(n.cohort_month || '-01', '%Y-%m-%d'),
                      strptime(n.order_month || '-01', '%Y-%m-%d')) AS INTEGER) AS months_since,
       s.n_customers AS cohort_size, n.n_customers,
       n.n_customers::DOUBLE / s.n_customers AS retention
FROM n JOIN n s ON s.cohort_month = n.cohort_month AND s.order_month = s.cohort_month
