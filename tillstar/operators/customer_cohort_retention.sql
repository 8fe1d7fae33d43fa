WITH sales AS (
  SELECT *, date_trunc('month', order_date)::DATE AS month FROM fact_sales WHERE customer_id NOT IN ('CUST-GUEST', 'WALK-IN')
), firsts AS (SELECT customer_id, min(month) AS cohort_month FROM sales GROUP BY ALL),
sizes AS (SELECT cohort_month, count(*) AS n FROM firsts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since_first, any_value(n) AS cohort_customers,
  count(DISTINCT customer_id) AS active_customers,
  (floor(count(DISTINCT customer_id) * 2000 / any_value(n)::DECIMAL(18,0) / 2 + 0.5) / 10)::DECIMAL(4,1) AS retention_pct,
  sum(total_amount)::DECIMAL(18,2) AS total_revenue
FROM sales JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month) GROUP BY cohort_month, month
