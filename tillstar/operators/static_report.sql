-- The four static-report panels as one long table.
SELECT 'daily_revenue' AS panel, strftime(order_date, '%Y-%m-%d') AS label, sales_channel AS series,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS value
FROM daily_channel_performance GROUP BY order_date, sales_channel
UNION ALL
SELECT 'category_revenue', category, NULL, CAST(sum(total_revenue) AS DECIMAL(18, 2))
FROM dim_products GROUP BY category
UNION ALL
SELECT 'tier_customers', customer_tier, NULL, CAST(count(*) AS DECIMAL(18, 2))
FROM dim_customers GROUP BY customer_tier
UNION ALL
SELECT 'country_revenue', country, NULL, CAST(sum(total_revenue) AS DECIMAL(18, 2))
FROM daily_channel_performance GROUP BY country
