-- Headline KPIs of every pair of dashboard filter choices.
WITH channels AS (SELECT 'All' AS c UNION SELECT sales_channel FROM daily_channel_performance),
countries AS (SELECT 'All' AS k UNION SELECT country FROM daily_channel_performance),
totals AS (
  SELECT c, k, coalesce(sum(total_revenue), 0)::DECIMAL(18,2) AS revenue, coalesce(sum(total_orders), 0)::BIGINT AS orders,
    coalesce(sum(total_units_sold), 0)::BIGINT AS units
  FROM channels CROSS JOIN countries LEFT JOIN daily_channel_performance ON c IN ('All', sales_channel) AND k IN ('All', country) GROUP BY ALL
)
SELECT c AS sales_channel, k AS country, revenue AS total_revenue, orders AS total_orders, units AS total_units,
  CASE WHEN orders > 0 THEN ((200 * revenue)::HUGEINT + orders) // (2 * orders) / 100.0 ELSE 0 END::DECIMAL(18,2) AS aov
FROM totals
