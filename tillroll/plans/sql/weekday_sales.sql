-- Sales by ISO weekday.
SELECT CAST(isodow(order_date) AS INTEGER) AS weekday, count(*) AS n_lines,
       count(DISTINCT cart_id) AS n_carts, CAST(sum(total_amount) AS DECIMAL(22,2)) AS revenue
FROM order_fact WHERE order_date IS NOT NULL GROUP BY 1
