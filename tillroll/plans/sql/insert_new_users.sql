-- User dimension after adding ids never seen before, each from its first snapshot row.
WITH firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS rn FROM users)
  WHERE rn = 1
), fresh AS (
  SELECT id AS user_id, username, email, address.city AS city
  FROM firsts f WHERE NOT EXISTS (SELECT 1 FROM user_dim d WHERE d.user_id = f.id)
)
SELECT user_id, username, email, city, state, created_at FROM user_dim
UNION ALL
SELECT user_id, username, email, city, 'N/A', TIMESTAMP '2025-01-02 06:00:00' FROM fresh
WHERE coalesce(length(username), 0) <= 100 AND coalesce(length(email), 0) <= 150
  AND coalesce(length(city), 0) <= 100
