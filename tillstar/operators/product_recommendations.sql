-- The ten products whose buyers overlap most with each product's.
WITH purchases AS (
  SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE customer_id NOT IN ('CUST-GUEST', 'WALK-IN') AND product_id IS NOT NULL
), buyers AS (SELECT product_id, count(*) AS n FROM purchases GROUP BY ALL),
pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_customers
  FROM purchases a JOIN purchases b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY ALL
), alike AS (
  SELECT p.*, shared_customers::DOUBLE / (x.n + y.n - shared_customers) AS similarity
  FROM pairs p JOIN buyers x USING (product_id) JOIN buyers y ON y.product_id = related_product_id
)
SELECT product_id, (row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id))::INT AS position,
  related_product_id, shared_customers, similarity
FROM alike QUALIFY position <= 10
