-- Exact distinct customers per mart group, the figure the estimate is held to.
SELECT order_date, sales_channel, country, CAST(count(DISTINCT customer_id) AS DOUBLE) AS approx_unique_customers
FROM fact_sales
GROUP BY order_date, sales_channel, country
