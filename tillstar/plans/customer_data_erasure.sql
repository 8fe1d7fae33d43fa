-- Conformed sales after customers without a row since the limit became unknown, and old names were removed.
WITH due AS (
  SELECT customer_id FROM (
    SELECT customer_id, landed_at FROM web_order_feed
    UNION ALL SELECT loyalty_card_no, landed_at FROM pos_receipt_feed
  ) seen
  WHERE customer_id NOT IN ('CUST-GUEST', 'WALK-IN')
  GROUP BY customer_id
  HAVING max(landed_at) < CAST(:as_of AS TIMESTAMP) - INTERVAL 180 DAY
), behind AS (
  SELECT order_id, landed_at FROM web_order_feed
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY order_date DESC NULLS FIRST, landed_at DESC NULLS FIRST) = 1
)
SELECT s.order_id, order_date, transaction_timestamp,
       CASE WHEN due.customer_id IS NULL THEN s.customer_id WHEN sales_channel = 'WEB' THEN 'CUST-GUEST' ELSE 'WALK-IN' END AS customer_id,
       CASE WHEN sales_channel = 'WEB' AND (due.customer_id IS NOT NULL OR s.customer_id = 'CUST-GUEST'
                 AND behind.landed_at < CAST(:as_of AS TIMESTAMP) - INTERVAL 180 DAY)
            THEN NULL ELSE customer_name END AS customer_name,
       country, product_id, category, quantity, unit_price, total_amount, payment_method, order_status, platform, sales_channel, _transformed_at
FROM conformed_sales s
LEFT JOIN due ON due.customer_id = s.customer_id
LEFT JOIN behind ON behind.order_id IS NOT DISTINCT FROM s.order_id
