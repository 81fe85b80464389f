-- Dimension rows whose bucket or flag no longer matches the stored price or score.
WITH e AS (
  SELECT product_id, price, price_bucket,
         CASE WHEN price < 20 THEN 'Budget' WHEN price < 50 THEN 'Mid' WHEN price < 100 THEN 'Premium'
              ELSE 'Luxury' END AS expected_bucket,
         rating_score, high_rated,
         CASE WHEN rating_score >= 4.0 THEN 'Yes' ELSE 'No' END AS expected_high_rated
  FROM product_dim
)
SELECT * FROM e
WHERE price_bucket IS DISTINCT FROM expected_bucket OR high_rated IS DISTINCT FROM expected_high_rated
