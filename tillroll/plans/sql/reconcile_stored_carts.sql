-- Each cart's first stored load against its first copy in today's order lines.
WITH first_load AS (
  SELECT cart_id, min(CAST(created_at AS DATE)) AS d FROM order_fact
  WHERE cart_id IS NOT NULL GROUP BY cart_id
), stored AS (
  SELECT f.cart_id, count(*) AS stored_lines, CAST(sum(f.total_amount) AS DECIMAL(22,2)) AS stored_amount
  FROM order_fact f JOIN first_load m ON f.cart_id = m.cart_id AND CAST(f.created_at AS DATE) = m.d
  GROUP BY f.cart_id
), lines AS @include(build_order_lines),
first_copy AS (SELECT cart_id, min(cart_src_pos) AS p FROM lines GROUP BY cart_id),
today AS (
  SELECT l.cart_id, count(*) AS today_lines,
         CAST(round(sum(l.total_amount), 2) AS DECIMAL(22,2)) AS today_amount
  FROM lines l JOIN first_copy c ON l.cart_id = c.cart_id AND l.cart_src_pos = c.p
  GROUP BY l.cart_id
)
SELECT coalesce(s.cart_id, t.cart_id) AS cart_id, s.stored_lines, s.stored_amount,
       t.today_lines, t.today_amount,
       CASE WHEN t.cart_id IS NULL THEN 'missing_today' WHEN s.cart_id IS NULL THEN 'new_today'
            WHEN s.stored_lines = t.today_lines AND s.stored_amount IS NOT DISTINCT FROM t.today_amount
              THEN 'same' ELSE 'changed' END AS status
FROM stored s FULL OUTER JOIN today t ON s.cart_id = t.cart_id
