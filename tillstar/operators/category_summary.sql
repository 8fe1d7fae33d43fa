-- Revenue and units per product-dimension category.
SELECT category,
       CAST(sum(total_revenue) AS DECIMAL(18, 2)) AS total_revenue,
       CAST(sum(total_units_sold) AS BIGINT) AS total_units_sold
FROM dim_products
GROUP BY category
ORDER BY total_revenue DESC NULLS LAST, category
