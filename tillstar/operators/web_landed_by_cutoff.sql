-- Web feed rows landed by the cut-off.
SELECT * FROM web_order_feed WHERE landed_at <= CAST(:cutoff AS TIMESTAMP)
