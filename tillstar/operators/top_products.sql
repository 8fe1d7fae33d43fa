-- The ten best-selling products by revenue, ties by product id.
SELECT product_id, category, avg_unit_price, total_units_sold, total_revenue, total_orders
FROM dim_products
ORDER BY total_revenue DESC NULLS LAST, product_id
LIMIT 10
