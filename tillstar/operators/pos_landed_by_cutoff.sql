-- Receipt feed rows landed by the cut-off.
SELECT * FROM pos_receipt_feed WHERE landed_at <= CAST(:cutoff AS TIMESTAMP)
