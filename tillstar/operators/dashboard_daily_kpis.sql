-- Trend rows of the unfiltered dashboard slice, oldest date first.
SELECT * FROM daily_channel_performance ORDER BY order_date
