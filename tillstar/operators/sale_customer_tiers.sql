-- Each sale with its customer's distinct orders up to its time, and the tier they gave.
SELECT sales_key, customer_id, transaction_timestamp, total_amount, orders_so_far,
  CASE WHEN customer_id IN ('CUST-GUEST', 'WALK-IN') THEN 'Anonymous' WHEN orders_so_far >= 5 THEN 'VIP / High Frequency'
    WHEN orders_so_far >= 2 THEN 'Repeat Customer' ELSE 'One-Time Customer' END AS tier_at_sale
FROM (
  SELECT *, count(DISTINCT order_id) OVER (PARTITION BY customer_id ORDER BY transaction_timestamp RANGE UNBOUNDED PRECEDING) AS orders_so_far
  FROM fact_sales
)
