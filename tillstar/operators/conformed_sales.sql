-- Both clean channels stacked in the sixteen shared columns.
SELECT order_id, order_date, transaction_timestamp, customer_id, customer_name, country,
       product_id, category, quantity, unit_price, total_amount, payment_method,
       order_status, platform, sales_channel, _transformed_at
FROM silver_web_sales
UNION ALL
SELECT order_id, order_date, transaction_timestamp, customer_id, customer_name, country,
       product_id, category, quantity, unit_price, total_amount, payment_method,
       order_status, platform, sales_channel, _transformed_at
FROM silver_pos_sales
