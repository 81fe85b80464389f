-- Per order month: carts and the mean, median and largest count of distinct products per cart.
WITH c AS (
  SELECT cart_id, strftime(order_date, '%Y-%m') AS order_month, count(DISTINCT product_id) AS sz
  FROM order_fact WHERE cart_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
)
SELECT order_month, count(*) AS n_carts, avg(sz)::DOUBLE AS mean_products,
       median(sz)::DOUBLE AS median_products, max(sz) AS max_products
FROM c GROUP BY order_month
