-- Daily sales per store from clean receipts.
SELECT order_date, store_location,
       CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
       CAST(count(*) FILTER (WHERE customer_id = 'WALK-IN') AS BIGINT) AS walk_in_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue
FROM silver_pos_sales
GROUP BY order_date, store_location
