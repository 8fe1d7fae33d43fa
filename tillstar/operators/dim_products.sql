-- Product dimension with the unweighted mean price rounded once from integer cents.
SELECT
    product_id,
    max(category) AS category,
    min(unit_price) AS min_unit_price,
    max(unit_price) AS max_unit_price,
    CAST(CAST(sign(sum(unit_price)) * ((2 * abs(CAST(sum(unit_price) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(18, 0))
         * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS avg_unit_price,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue,
    CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders
FROM conformed_sales
GROUP BY product_id
