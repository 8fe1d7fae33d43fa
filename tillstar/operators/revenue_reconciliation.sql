-- Revenue and units of each gold table.
SELECT 'fct_sales' AS source, CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue, CAST(sum(quantity) AS BIGINT) AS total_units FROM fact_sales
UNION ALL
SELECT 'dim_customers', CAST(sum(lifetime_spend) AS DECIMAL(18, 2)), CAST(sum(total_units_purchased) AS BIGINT) FROM dim_customers
UNION ALL
SELECT 'dim_products', CAST(sum(total_revenue) AS DECIMAL(18, 2)), CAST(sum(total_units_sold) AS BIGINT) FROM dim_products
UNION ALL
SELECT 'gold_daily_channel_performance', CAST(sum(total_revenue) AS DECIMAL(18, 2)), CAST(sum(total_units_sold) AS BIGINT) FROM daily_channel_performance
