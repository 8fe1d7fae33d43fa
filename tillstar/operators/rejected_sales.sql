-- Raw rows that yield no silver row, with the reason; ranks every row per id.
WITH web AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC NULLS FIRST, landed_at DESC NULLS FIRST,
                 customer_id NULLS LAST, customer_name NULLS LAST, country NULLS LAST,
                 product_id NULLS LAST, category NULLS LAST, quantity NULLS LAST,
                 unit_price NULLS LAST, payment_method NULLS LAST, order_status NULLS LAST,
                 platform NULLS LAST) AS rn
    FROM web_order_feed
), pos AS (
    SELECT *, row_number() OVER (
        PARTITION BY receipt_no
        ORDER BY sale_datetime DESC NULLS FIRST, landed_at DESC NULLS FIRST,
                 loyalty_card_no NULLS LAST, store_location NULLS LAST, country NULLS LAST,
                 item_code NULLS LAST, department NULLS LAST, qty NULLS LAST,
                 item_price NULLS LAST, tender_type NULLS LAST, register_no NULLS LAST,
                 cashier_id NULLS LAST) AS rn
    FROM pos_receipt_feed
)
SELECT * FROM (
    SELECT 'WEB' AS sales_channel, order_id, landed_at,
           CASE WHEN rn > 1 THEN 'superseded'
                WHEN order_date IS NULL OR order_date > CAST(CAST(:as_of AS TIMESTAMP) AS DATE) THEN 'bad_date'
                WHEN quantity IS NULL OR quantity <= 0 THEN 'bad_quantity'
                WHEN unit_price IS NULL OR unit_price <= 0 THEN 'bad_price'
                WHEN country IS NULL OR country = 'UNKNOWN' THEN 'bad_country' END AS reason
    FROM web
    UNION ALL
    SELECT 'POS', receipt_no, landed_at,
           CASE WHEN rn > 1 THEN 'superseded'
                WHEN sale_datetime IS NULL OR sale_datetime > CAST(:as_of AS TIMESTAMP) THEN 'bad_date'
                WHEN qty IS NULL OR qty <= 0 THEN 'bad_quantity'
                WHEN item_price IS NULL OR item_price <= 0 THEN 'bad_price'
                WHEN country IS NULL OR country = 'XX' THEN 'bad_country' END
    FROM pos
) r
WHERE reason IS NOT NULL
