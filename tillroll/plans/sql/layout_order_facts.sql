-- Every fact row with its order month.
SELECT *, strftime(order_date, '%Y-%m') AS order_month FROM order_fact
