-- Sales priced outside the catalogue band of their product.
SELECT f.sales_key, f.sales_channel, f.product_id, f.unit_price, c.base_price_min, c.base_price_max
FROM fact_sales f
JOIN product_catalog c ON c.product_id = f.product_id
WHERE f.unit_price < c.base_price_min OR f.unit_price > c.base_price_max
