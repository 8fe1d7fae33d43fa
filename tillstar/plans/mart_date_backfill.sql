-- Stored mart rows of the backfilled range: the daily mart of the whole feeds, cut to the range.
SELECT * FROM daily_channel_performance
WHERE order_date BETWEEN CAST(:start_date AS DATE) AND CAST(:end_date AS DATE)
