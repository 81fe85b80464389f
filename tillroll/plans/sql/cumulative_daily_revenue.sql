-- Revenue per order date and its running total.
WITH d AS (SELECT order_date, sum(total_amount) AS r FROM order_fact
           WHERE order_date IS NOT NULL GROUP BY order_date)
SELECT order_date, CAST(r AS DECIMAL(22,2)) AS day_revenue,
       CAST(sum(r) OVER (ORDER BY order_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(22,2)) AS cumulative_revenue
FROM d
