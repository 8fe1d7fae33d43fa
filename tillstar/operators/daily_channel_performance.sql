-- Daily mart per date, channel and country.
SELECT
    order_date,
    sales_channel,
    country,
    CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
    CAST(count(DISTINCT customer_id) AS BIGINT) AS total_unique_customers,
    CAST(sum(quantity) AS BIGINT) AS total_units_sold,
    CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue,
    CAST(CAST(sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(18, 0))
         * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS avg_order_value
FROM fact_sales
GROUP BY order_date, sales_channel, country
