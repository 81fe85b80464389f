-- Clean product rows as the upsert sees them: NaN as null, cleaned title, bucket.
SELECT id, src_pos, category, CAST(rating.count AS INTEGER) AS rating_count,
       CASE WHEN NOT isnan(price) THEN price END AS price,
       CASE WHEN NOT isnan(rating.rate) THEN rating.rate END AS rating_score,
       regexp_replace(regexp_replace(title, '[^a-zA-Z0-9\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g'),
                      '^[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS title_clean,
       CASE WHEN price < 20 THEN 'Budget' WHEN price < 50 THEN 'Mid'
            WHEN price < 100 THEN 'Premium' ELSE 'Luxury' END AS price_bucket
FROM products
