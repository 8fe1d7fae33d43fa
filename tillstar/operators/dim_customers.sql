-- Customer dimension; means use integer cents so the single rounding is exact.
SELECT
    customer_id,
    CASE WHEN customer_id = 'CUST-GUEST' THEN 'Guest Web Shopper'
         WHEN customer_id = 'WALK-IN' THEN 'Anonymous Walk-in'
         ELSE max(customer_name) END AS customer_name,
    min(order_date) AS first_order_date,
    max(order_date) AS last_order_date,
    CAST(count(DISTINCT order_id) AS BIGINT) AS total_orders,
    CAST(sum(quantity) AS BIGINT) AS total_units_purchased,
    CAST(sum(total_amount) AS DECIMAL(18, 2)) AS lifetime_spend,
    CAST(CAST(sign(sum(total_amount)) * ((2 * abs(CAST(sum(total_amount) * 100 AS HUGEINT)) + count(*)) // (2 * count(*))) AS DECIMAL(18, 0))
         * CAST(0.01 AS DECIMAL(3, 2)) AS DECIMAL(10, 2)) AS avg_order_value,
    CASE WHEN count(*) FILTER (WHERE sales_channel = 'WEB') >= count(*) FILTER (WHERE sales_channel = 'POS')
         THEN 'WEB' ELSE 'POS' END AS preferred_channel,
    CASE WHEN customer_id IN ('CUST-GUEST', 'WALK-IN') THEN 'Anonymous'
         WHEN count(DISTINCT order_id) >= 5 THEN 'VIP / High Frequency'
         WHEN count(DISTINCT order_id) >= 2 THEN 'Repeat Customer'
         ELSE 'One-Time Customer' END AS customer_tier
FROM conformed_sales
GROUP BY customer_id
