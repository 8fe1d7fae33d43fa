-- Mart groups whose figures differ between the mart of rows landed by the cut-off and the mart of all rows.
SELECT
    COALESCE(a.order_date, b.order_date) AS order_date,
    COALESCE(a.sales_channel, b.sales_channel) AS sales_channel,
    COALESCE(a.country, b.country) AS country,
    a.total_revenue AS revenue_before,
    a.total_orders AS orders_before,
    b.total_revenue AS revenue_after,
    b.total_orders AS orders_after
FROM daily_channel_performance_landed_by_cutoff a
FULL OUTER JOIN daily_channel_performance b
  ON a.order_date = b.order_date AND a.sales_channel = b.sales_channel AND a.country = b.country
WHERE a.order_date IS NULL OR b.order_date IS NULL
   OR a.total_orders IS DISTINCT FROM b.total_orders
   OR a.total_unique_customers IS DISTINCT FROM b.total_unique_customers
   OR a.total_units_sold IS DISTINCT FROM b.total_units_sold
   OR a.total_revenue IS DISTINCT FROM b.total_revenue
   OR a.avg_order_value IS DISTINCT FROM b.avg_order_value
