-- Revenue and customers per stored city.
SELECT u.city, count(DISTINCT f.user_id) AS n_users, count(*) AS n_lines,
       CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS revenue
FROM order_fact f JOIN user_dim u ON f.user_id = u.user_id
GROUP BY u.city
