-- Sales per channel and order status.
SELECT sales_channel, order_status,
       CAST(count(*) AS BIGINT) AS sales_rows,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       CAST(sum(total_amount) AS DECIMAL(18, 2)) AS total_revenue
FROM fact_sales
GROUP BY sales_channel, order_status
