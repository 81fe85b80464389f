-- All stored facts per product category (null category kept), stamped with the run date.
SELECT p.category, count(f.order_id) AS total_orders,
       CAST(sum(f.total_amount) AS DECIMAL(12,2)) AS total_revenue,
       CAST(CASE WHEN count(f.total_amount) > 0 THEN CAST(sign(sum(f.total_amount)) * ((2 * abs(CAST(sum(f.total_amount) * 100 AS HUGEINT)) + count(f.total_amount)) // (2 * count(f.total_amount))) AS DECIMAL(20,0)) * 0.01 END AS DECIMAL(10,2)) AS avg_order_value,
       DATE '2025-01-02' AS report_date
FROM order_fact f JOIN product_dim p ON f.product_id = p.product_id
GROUP BY p.category
