-- The receipt feed as read back from CSV: unchanged, except that empty text reads back as NULL.
SELECT NULLIF(receipt_no, '') AS receipt_no, sale_datetime, NULLIF(loyalty_card_no, '') AS loyalty_card_no,
       NULLIF(store_location, '') AS store_location, NULLIF(country, '') AS country,
       NULLIF(item_code, '') AS item_code, NULLIF(department, '') AS department, qty, item_price,
       NULLIF(tender_type, '') AS tender_type, NULLIF(register_no, '') AS register_no,
       NULLIF(cashier_id, '') AS cashier_id, landed_at
FROM pos_receipt_feed
