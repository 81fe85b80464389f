-- Fact rows of each cart's earliest load date; rows without a cart are kept.
WITH first_load AS (
  SELECT cart_id, min(CAST(created_at AS DATE)) AS d FROM order_fact
  WHERE cart_id IS NOT NULL GROUP BY cart_id
)
SELECT f.order_id, f.cart_id, f.user_id, f.product_id, f.quantity, f.unit_price, f.total_amount,
       f.order_date, f.created_at
FROM order_fact f LEFT JOIN first_load m ON f.cart_id = m.cart_id
WHERE f.cart_id IS NULL OR CAST(f.created_at AS DATE) = m.d
