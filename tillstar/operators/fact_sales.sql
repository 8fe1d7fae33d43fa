-- Sales fact: an MD5 key over order, product and channel, NULL parts as empty text.
SELECT
    md5(COALESCE(order_id, '') || '_' || COALESCE(product_id, '') || '_' || COALESCE(sales_channel, '')) AS sales_key,
    order_id, sales_channel, order_date, transaction_timestamp, customer_id, product_id,
    category, country, quantity, unit_price, total_amount, payment_method, order_status, platform
FROM conformed_sales
