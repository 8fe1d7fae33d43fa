-- Daily revenue per channel and the median of the same weekday in the eight weeks before.
WITH spans AS (SELECT sales_channel, min(order_date) AS first, (SELECT max(order_date) FROM daily_revenue_trend) AS latest FROM daily_revenue_trend GROUP BY ALL),
days AS (
  SELECT d.order_date, d.sales_channel, coalesce(t.daily_revenue, 0)::DECIMAL(18,2) AS daily_revenue
  FROM (SELECT sales_channel, unnest(generate_series(first, latest, INTERVAL 1 DAY))::DATE AS order_date FROM spans) d
  LEFT JOIN daily_revenue_trend t USING (sales_channel, order_date)
), earlier AS (
  SELECT d.order_date, d.sales_channel, list_sort(list((100 * e.daily_revenue)::BIGINT)) AS cents
  FROM days d JOIN days e ON e.sales_channel = d.sales_channel AND d.order_date - e.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
  GROUP BY ALL
), compared AS (
  SELECT d.*, CASE WHEN len(cents) >= 4 THEN ((cents[(len(cents) + 1) // 2] + cents[len(cents) // 2 + 1] + 1) // 2)::DECIMAL(20,2) / 100 END::DECIMAL(18,2) AS usual_revenue
  FROM days d LEFT JOIN earlier USING (order_date, sales_channel)
)
SELECT *, CASE WHEN usual_revenue IS NULL THEN NULL WHEN daily_revenue > 2 * usual_revenue THEN 'high'
  WHEN 2 * daily_revenue < usual_revenue THEN 'low' ELSE 'normal' END AS verdict
FROM compared
