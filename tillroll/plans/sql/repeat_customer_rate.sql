-- Share of buying customers with at least two carts.
WITH u AS (SELECT user_id, count(DISTINCT cart_id) AS carts FROM order_fact
           WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT count(*) AS n_customers, count(*) FILTER (WHERE carts >= 2) AS n_repeat,
       CASE WHEN count(*) > 0 THEN (count(*) FILTER (WHERE carts >= 2)) / count(*) END AS repeat_rate
FROM u
