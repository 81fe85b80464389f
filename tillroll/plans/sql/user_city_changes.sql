-- Stored users whose latest snapshot city differs from the stored first version.
WITH latest AS (
  SELECT id, address.city AS new_city
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos DESC) AS rn FROM users)
  WHERE rn = 1
)
SELECT d.user_id, d.city AS stored_city, l.new_city
FROM user_dim d JOIN latest l ON d.user_id = l.id
WHERE d.city IS DISTINCT FROM l.new_city
