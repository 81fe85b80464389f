-- Lines, units and exact revenue per non-null order date over the batch's order lines.
SELECT order_date, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS DECIMAL(28,6)) AS revenue
FROM @include(build_order_lines)
WHERE order_date IS NOT NULL
GROUP BY order_date
