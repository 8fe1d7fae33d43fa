-- Revenue per country from the daily mart.
SELECT country, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue
FROM daily_channel_performance
GROUP BY country
ORDER BY total_revenue DESC NULLS LAST, country
