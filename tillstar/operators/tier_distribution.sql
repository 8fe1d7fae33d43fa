-- Customers per tier.
SELECT customer_tier, CAST(count(*) AS BIGINT) AS customer_count
FROM dim_customers
GROUP BY customer_tier
