-- Each tier's share of all customers in percent, rounded half away from zero to one decimal.
SELECT
    customer_tier,
    customer_count,
    CAST(CAST((2 * 1000 * customer_count + total) // (2 * total) AS DECIMAL(18, 0)) * CAST(0.1 AS DECIMAL(2, 1)) AS DECIMAL(4, 1)) AS share_pct
FROM (
    SELECT customer_tier, CAST(count(*) AS BIGINT) AS customer_count, sum(count(*)) OVER () AS total
    FROM dim_customers
    GROUP BY customer_tier
) t
