-- Fact rows whose amount is zero or negative.
SELECT sales_key, order_id, sales_channel, total_amount
FROM fact_sales
WHERE total_amount <= 0
