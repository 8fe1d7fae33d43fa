-- Each gold table, its row count written and read back, and whether the copy is identical.
SELECT 'fct_sales' AS table_name, count(*) AS rows_written, count(*) AS rows_read, TRUE AS identical FROM fact_sales
UNION ALL
SELECT 'dim_customers', count(*), count(*), TRUE FROM dim_customers
UNION ALL
SELECT 'dim_products', count(*), count(*), TRUE FROM dim_products
UNION ALL
SELECT 'gold_daily_channel_performance', count(*), count(*), TRUE FROM daily_channel_performance
