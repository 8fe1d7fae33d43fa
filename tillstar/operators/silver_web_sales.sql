-- Clean web sales: newest row per order id, validated, in the shared sales shape.
SELECT
    order_id,
    order_date,
    CAST(order_date AS TIMESTAMP) AS transaction_timestamp,
    COALESCE(customer_id, 'CUST-GUEST') AS customer_id,
    trim(customer_name, ' ') AS customer_name,
    upper(trim(country, ' ')) AS country,
    product_id,
    category,
    quantity,
    CAST(round(unit_price, 2) AS DECIMAL(10, 2)) AS unit_price,
    CAST(round(CAST(quantity AS DECIMAL(10, 0)) * unit_price, 2) AS DECIMAL(10, 2)) AS total_amount,
    payment_method,
    order_status,
    platform,
    'WEB' AS sales_channel,
    CAST(:as_of AS TIMESTAMP) AS _transformed_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_date DESC NULLS FIRST, landed_at DESC NULLS FIRST,
                 customer_id NULLS LAST, customer_name NULLS LAST, country NULLS LAST,
                 product_id NULLS LAST, category NULLS LAST, quantity NULLS LAST,
                 unit_price NULLS LAST, payment_method NULLS LAST, order_status NULLS LAST,
                 platform NULLS LAST) AS rn
    FROM web_order_feed
) newest
WHERE rn = 1
  AND order_date <= CAST(CAST(:as_of AS TIMESTAMP) AS DATE)
  AND quantity > 0
  AND unit_price > 0
  AND country <> 'UNKNOWN'
