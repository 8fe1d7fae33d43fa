-- Revenue per catalogue web category; unmatched sales form one NULL group.
SELECT c.web_category,
       CAST(sum(f.total_amount) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(f.quantity) AS BIGINT) AS total_units_sold,
       CAST(count(DISTINCT CASE WHEN f.order_id IS NOT NULL THEN f.sales_channel || '|' || f.order_id END) AS BIGINT) AS total_orders
FROM fact_sales f
LEFT JOIN product_catalog c ON c.product_id = f.product_id
GROUP BY c.web_category
