-- The raw receipt feed stamped with the load time.
SELECT *, CAST(:as_of AS TIMESTAMP) AS _loaded_at FROM pos_receipt_feed
