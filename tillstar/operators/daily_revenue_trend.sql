-- Revenue per date and channel, countries summed.
SELECT order_date, sales_channel, CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS daily_revenue
FROM daily_channel_performance
GROUP BY order_date, sales_channel
ORDER BY order_date, sales_channel
