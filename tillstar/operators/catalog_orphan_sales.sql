-- Fact rows whose non-NULL product id is not in the product master.
SELECT sales_key, order_id, sales_channel, product_id
FROM fact_sales f
WHERE product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_catalog c WHERE c.product_id = f.product_id)
