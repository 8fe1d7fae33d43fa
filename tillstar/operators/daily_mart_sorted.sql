-- The daily mart in published order (order is checked separately from content).
SELECT * FROM daily_channel_performance
ORDER BY order_date DESC, sales_channel, country
