-- The 39 data-quality checks over the built tables, one row per check.
SELECT *, failures = 0 AS passed FROM (
SELECT 'slv_ecommerce_sales' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM silver_web_sales
UNION ALL
SELECT 'slv_ecommerce_sales' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM silver_web_sales
UNION ALL
SELECT 'slv_ecommerce_sales' AS table_name, 'quantity' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM silver_web_sales
UNION ALL
SELECT 'slv_ecommerce_sales' AS table_name, 'unit_price' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM silver_web_sales
UNION ALL
SELECT 'slv_ecommerce_sales' AS table_name, 'total_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM silver_web_sales
UNION ALL
SELECT 'slv_ecommerce_sales' AS table_name, 'order_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT order_id FROM silver_web_sales WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) d
UNION ALL
SELECT 'slv_ecommerce_sales' AS table_name, 'sales_channel' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT sales_channel) AS BIGINT) AS failures FROM silver_web_sales WHERE sales_channel NOT IN ('WEB')
UNION ALL
SELECT 'slv_pos_sales' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM silver_pos_sales
UNION ALL
SELECT 'slv_pos_sales' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM silver_pos_sales
UNION ALL
SELECT 'slv_pos_sales' AS table_name, 'quantity' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM silver_pos_sales
UNION ALL
SELECT 'slv_pos_sales' AS table_name, 'unit_price' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE unit_price IS NULL) AS BIGINT) AS failures FROM silver_pos_sales
UNION ALL
SELECT 'slv_pos_sales' AS table_name, 'order_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT order_id FROM silver_pos_sales WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1) d
UNION ALL
SELECT 'slv_pos_sales' AS table_name, 'sales_channel' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT sales_channel) AS BIGINT) AS failures FROM silver_pos_sales WHERE sales_channel NOT IN ('POS')
UNION ALL
SELECT 'slv_conformed_sales' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM conformed_sales
UNION ALL
SELECT 'slv_conformed_sales' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM conformed_sales
UNION ALL
SELECT 'slv_conformed_sales' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM conformed_sales
UNION ALL
SELECT 'slv_conformed_sales' AS table_name, 'total_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM conformed_sales
UNION ALL
SELECT 'slv_conformed_sales' AS table_name, 'sales_channel' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT sales_channel) AS BIGINT) AS failures FROM conformed_sales WHERE sales_channel NOT IN ('WEB', 'POS')
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM dim_customers
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT customer_id FROM dim_customers WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1) d
UNION ALL
SELECT 'dim_customers' AS table_name, 'customer_tier' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT customer_tier) AS BIGINT) AS failures FROM dim_customers WHERE customer_tier NOT IN ('Anonymous', 'VIP / High Frequency', 'Repeat Customer', 'One-Time Customer')
UNION ALL
SELECT 'dim_customers' AS table_name, 'preferred_channel' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT preferred_channel) AS BIGINT) AS failures FROM dim_customers WHERE preferred_channel NOT IN ('WEB', 'POS')
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'category' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE category IS NULL) AS BIGINT) AS failures FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_revenue IS NULL) AS BIGINT) AS failures FROM dim_products
UNION ALL
SELECT 'dim_products' AS table_name, 'product_id' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT product_id FROM dim_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1) d
UNION ALL
SELECT 'fct_sales' AS table_name, 'sales_key' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE sales_key IS NULL) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'fct_sales' AS table_name, 'order_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'fct_sales' AS table_name, 'customer_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE customer_id IS NULL) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'fct_sales' AS table_name, 'product_id' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'fct_sales' AS table_name, 'quantity' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'fct_sales' AS table_name, 'total_amount' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_amount IS NULL) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'fct_sales' AS table_name, 'sales_key' AS column_name, 'unique' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM (SELECT sales_key FROM fact_sales WHERE sales_key IS NOT NULL GROUP BY sales_key HAVING count(*) > 1) d
UNION ALL
SELECT 'fct_sales' AS table_name, 'sales_channel' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT sales_channel) AS BIGINT) AS failures FROM fact_sales WHERE sales_channel NOT IN ('WEB', 'POS')
UNION ALL
SELECT 'fct_sales' AS table_name, 'product_id' AS column_name, 'relationships' AS check_name, CAST(count(*) AS BIGINT) AS failures FROM fact_sales f WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products p WHERE p.product_id = f.product_id)
UNION ALL
SELECT 'fct_sales' AS table_name, 'total_amount' AS column_name, 'positive_amount' AS check_name, CAST(count(*) FILTER (WHERE total_amount <= 0) AS BIGINT) AS failures FROM fact_sales
UNION ALL
SELECT 'gold_daily_channel_performance' AS table_name, 'order_date' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE order_date IS NULL) AS BIGINT) AS failures FROM daily_channel_performance
UNION ALL
SELECT 'gold_daily_channel_performance' AS table_name, 'total_revenue' AS column_name, 'not_null' AS check_name, CAST(count(*) FILTER (WHERE total_revenue IS NULL) AS BIGINT) AS failures FROM daily_channel_performance
UNION ALL
SELECT 'gold_daily_channel_performance' AS table_name, 'sales_channel' AS column_name, 'accepted_values' AS check_name, CAST(count(DISTINCT sales_channel) AS BIGINT) AS failures FROM daily_channel_performance WHERE sales_channel NOT IN ('WEB', 'POS')
) checks
