-- Customers and lifetime spend per tier and preferred channel.
SELECT
    customer_tier,
    preferred_channel,
    CAST(count(*) AS BIGINT) AS customer_count,
    CAST(sum(lifetime_spend) AS DECIMAL(18, 2)) AS total_spend,
    CAST(CAST(sign(sum(lifetime_spend)) * ((2 * abs(CAST(sum(lifetime_spend) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(18, 0))
         * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(18, 2)) AS avg_spend
FROM dim_customers
GROUP BY customer_tier, preferred_channel
