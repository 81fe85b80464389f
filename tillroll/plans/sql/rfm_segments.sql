-- Recency, frequency and money per customer scored in quintiles.
WITH u AS (
  SELECT user_id, CAST(DATE '2025-01-02' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT cart_id) AS frequency, CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
  FROM order_fact WHERE user_id IS NOT NULL GROUP BY user_id HAVING max(order_date) IS NOT NULL
)
SELECT user_id, recency_days, frequency, monetary,
       CAST(ntile(5) OVER (ORDER BY recency_days DESC, user_id) AS INTEGER) AS r_score,
       CAST(ntile(5) OVER (ORDER BY frequency, user_id) AS INTEGER) AS f_score,
       CAST(ntile(5) OVER (ORDER BY monetary NULLS FIRST, user_id) AS INTEGER) AS m_score
FROM u
