-- Product dimension after merging the clean batch: new keys inserted, existing keys
-- refresh price and score from their last accepted row, nothing deleted.
WITH clean AS @include(enriched_products),
accepted AS (
  SELECT * FROM clean
  WHERE price IS NOT NULL AND rating_score IS NOT NULL AND title_clean IS NOT NULL
    AND length(title_clean) <= 255
    AND abs(round(CAST(price AS DECIMAL(38,10)), 2)) < 100000000
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY src_pos) AS first_rn,
            row_number() OVER (PARTITION BY id ORDER BY src_pos DESC) AS last_rn
  FROM accepted
), batch AS (
  SELECT f.id AS product_id, f.title_clean, f.category, f.price_bucket, f.rating_count,
         CASE WHEN f.rating_score >= 4.0 THEN 'Yes' ELSE 'No' END AS high_rated,
         CAST(round(CAST(l.price AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) AS price,
         CAST(round(CAST(l.rating_score AS DECIMAL(38,10)), 2) AS DECIMAL(3,2)) AS rating_score
  FROM ranked f JOIN ranked l ON f.id = l.id AND f.first_rn = 1 AND l.last_rn = 1
)
SELECT t.product_id, t.title, t.category, coalesce(b.price, t.price) AS price, t.price_bucket,
       CASE WHEN b.product_id IS NOT NULL THEN b.rating_score ELSE t.rating_score END AS rating_score,
       t.rating_count, t.high_rated, t.created_at
FROM product_dim t LEFT JOIN batch b ON t.product_id = b.product_id
UNION ALL
SELECT b.product_id, b.title_clean, b.category, b.price, b.price_bucket, b.rating_score,
       b.rating_count, b.high_rated, TIMESTAMP '2025-01-02 06:00:00'
FROM batch b WHERE NOT EXISTS (SELECT 1 FROM product_dim t WHERE t.product_id = b.product_id)
