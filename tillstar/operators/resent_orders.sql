-- Sales at most an hour after an alike one, with the last sale before them that isn't.
WITH sales AS (
  SELECT sales_channel, customer_id, customer_name, product_id, total_amount, NULL AS store_location, NULL AS register_no, order_id, transaction_timestamp
  FROM silver_web_sales WHERE order_id IS NOT NULL
  UNION ALL
  SELECT sales_channel, customer_id, customer_name, product_id, total_amount, store_location, register_no, order_id, transaction_timestamp
  FROM silver_pos_sales WHERE order_id IS NOT NULL
), ordered AS (
  SELECT *, coalesce(transaction_timestamp - lag(transaction_timestamp) OVER alike <= INTERVAL 1 HOUR, false) AS again
  FROM sales
  WINDOW alike AS (PARTITION BY sales_channel, customer_id, customer_name, product_id, total_amount, store_location, register_no
                   ORDER BY transaction_timestamp, order_id)
), named AS (
  SELECT *, last_value(CASE WHEN NOT again THEN order_id END IGNORE NULLS) OVER (
    PARTITION BY sales_channel, customer_id, customer_name, product_id, total_amount, store_location, register_no
    ORDER BY transaction_timestamp, order_id ROWS UNBOUNDED PRECEDING) AS original_order_id
  FROM ordered
)
SELECT sales_channel, order_id, original_order_id, transaction_timestamp, total_amount FROM named WHERE again
