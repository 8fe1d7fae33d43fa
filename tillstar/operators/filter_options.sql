-- Values of the channel and country filters.
SELECT DISTINCT 'sales_channel' AS dimension, sales_channel AS value FROM daily_channel_performance WHERE sales_channel IS NOT NULL
UNION ALL
SELECT DISTINCT 'country' AS dimension, country AS value FROM daily_channel_performance WHERE country IS NOT NULL
