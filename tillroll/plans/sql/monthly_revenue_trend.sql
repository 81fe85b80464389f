-- Monthly revenue, lines and carts with the change against the previous month.
WITH m AS (
  SELECT strftime(order_date, '%Y-%m') AS order_month,
         CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue, count(*) AS n_lines,
         count(DISTINCT cart_id) AS n_carts
  FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1
), w AS (SELECT *, lag(revenue) OVER (ORDER BY order_month) AS prev_revenue FROM m)
SELECT order_month, revenue, n_lines, n_carts, prev_revenue,
       CASE WHEN prev_revenue <> 0
            THEN 100.0 * CAST(revenue - prev_revenue AS DOUBLE) / CAST(prev_revenue AS DOUBLE) END AS change_pct
FROM w
