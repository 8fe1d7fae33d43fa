-- The web feed as read back from CSV: unchanged, except that empty text reads back as NULL.
SELECT NULLIF(order_id, '') AS order_id, order_date, NULLIF(customer_id, '') AS customer_id,
       NULLIF(customer_name, '') AS customer_name, NULLIF(country, '') AS country,
       NULLIF(product_id, '') AS product_id, NULLIF(category, '') AS category, quantity, unit_price,
       NULLIF(payment_method, '') AS payment_method, NULLIF(order_status, '') AS order_status,
       NULLIF(platform, '') AS platform, landed_at
FROM web_order_feed
