-- Clean store sales: newest row per receipt, validated, in the shared shape plus store columns.
SELECT
    receipt_no AS order_id,
    sale_datetime AS transaction_timestamp,
    CAST(sale_datetime AS DATE) AS order_date,
    COALESCE(loyalty_card_no, 'WALK-IN') AS customer_id,
    'In-Store Customer' AS customer_name,
    upper(trim(country, ' ')) AS country,
    item_code AS product_id,
    department AS category,
    qty AS quantity,
    CAST(round(item_price, 2) AS DECIMAL(10, 2)) AS unit_price,
    CAST(round(CAST(qty AS DECIMAL(10, 0)) * item_price, 2) AS DECIMAL(10, 2)) AS total_amount,
    CASE WHEN tender_type = 'Card' THEN 'Credit Card' ELSE tender_type END AS payment_method,
    'Completed' AS order_status,
    'Physical POS' AS platform,
    store_location,
    register_no,
    cashier_id,
    'POS' AS sales_channel,
    CAST(:as_of AS TIMESTAMP) AS _transformed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY receipt_no
        ORDER BY sale_datetime DESC NULLS FIRST, landed_at DESC NULLS FIRST,
                 loyalty_card_no NULLS LAST, store_location NULLS LAST, country NULLS LAST,
                 item_code NULLS LAST, department NULLS LAST, qty NULLS LAST,
                 item_price NULLS LAST, tender_type NULLS LAST, register_no NULLS LAST,
                 cashier_id NULLS LAST) AS rn
    FROM pos_receipt_feed
) newest
WHERE rn = 1
  AND sale_datetime <= CAST(:as_of AS TIMESTAMP)
  AND qty > 0
  AND item_price > 0
  AND country <> 'XX'
