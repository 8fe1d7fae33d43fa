-- Headline KPIs of the unfiltered slice, with display texts.
SELECT
    total_revenue,
    total_orders,
    total_units,
    aov,
    '$' || format('{:,.2f}', total_revenue) AS revenue_text,
    format('{:,}', total_orders) AS orders_text,
    format('{:,}', total_units) AS units_text,
    '$' || format('{:,.2f}', aov) AS aov_text
FROM (
    SELECT
        total_revenue,
        total_orders,
        total_units,
        CASE WHEN total_orders > 0
             THEN CAST(CAST(sign(total_revenue) * ((2 * abs(CAST(total_revenue * 100 AS HUGEINT)) + total_orders) // (2 * total_orders)) AS DECIMAL(18, 0))
                  * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2))
             ELSE CAST(0 AS DECIMAL(18, 2)) END AS aov
    FROM (
        SELECT
            CAST(COALESCE(sum(total_revenue), 0) AS DECIMAL(18, 2)) AS total_revenue,
            CAST(COALESCE(sum(total_orders), 0) AS BIGINT) AS total_orders,
            CAST(COALESCE(sum(total_units_sold), 0) AS BIGINT) AS total_units
        FROM daily_channel_performance
    ) sums
) k
