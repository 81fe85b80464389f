-- Every fact row, unchanged.
SELECT * FROM order_fact
