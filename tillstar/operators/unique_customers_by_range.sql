-- Distinct customers of every range of months and filter choice.
WITH months AS (SELECT DISTINCT date_trunc('month', order_date)::DATE AS m FROM fact_sales),
choices AS (
  SELECT customer_id, date_trunc('month', order_date)::DATE AS m, unnest([sales_channel, 'All']) AS sales_channel, country FROM fact_sales
), every AS (SELECT customer_id, m, sales_channel, unnest([country, 'All']) AS country FROM choices)
SELECT f.m AS from_month, t.m AS to_month, sales_channel, country, count(DISTINCT customer_id) AS unique_customers
FROM months f JOIN months t ON f.m <= t.m JOIN every e ON e.m BETWEEN f.m AND t.m
GROUP BY ALL
