-- Days far from the median of the 28 days before, in median distances from that median.
WITH daily AS (SELECT * FROM @include(daily_category_revenue) WHERE order_date IS NOT NULL),
begins AS (SELECT category, min(order_date) AS first FROM daily GROUP BY category),
days AS (
  SELECT category, CAST(unnest(generate_series(first, (SELECT max(order_date) FROM daily), INTERVAL 1 DAY)) AS DATE) AS order_date
  FROM begins
), series AS (
  SELECT d.category, d.order_date, coalesce(r.revenue, 0) AS revenue
  FROM days d LEFT JOIN daily r ON d.category IS NOT DISTINCT FROM r.category AND d.order_date = r.order_date
), windows AS (
  SELECT *, list(CAST(revenue AS DOUBLE)) OVER (PARTITION BY category ORDER BY order_date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING) AS before
  FROM series
), centred AS (SELECT *, list_aggregate(before, 'median') AS expected FROM windows WHERE len(before) = 28),
spreads AS (SELECT *, list_aggregate(list_transform(before, lambda x: abs(x - expected)), 'median') AS spread FROM centred)
SELECT category, order_date, revenue, expected, 0.6745 * (CAST(revenue AS DOUBLE) - expected) / spread AS score
FROM spreads
WHERE spread > 0 AND abs(0.6745 * (CAST(revenue AS DOUBLE) - expected) / spread) >= 3.5
