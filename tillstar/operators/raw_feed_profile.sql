-- Volumes, ids, repeats and fault counts of both raw feeds.
WITH web AS (
    SELECT count(*) AS raw_rows, count(DISTINCT order_id) AS distinct_ids,
           count(*) FILTER (WHERE order_id IS NULL) AS null_ids,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM web_order_feed)) AS repeated_rows,
           count(*) FILTER (WHERE customer_id IS NULL) AS null_customers,
           count(*) FILTER (WHERE order_date IS NULL) AS null_times,
           count(*) FILTER (WHERE order_date > CAST(CAST(:as_of AS TIMESTAMP) AS DATE)) AS future_rows,
           count(*) FILTER (WHERE quantity <= 0) AS nonpositive_quantity,
           count(*) FILTER (WHERE unit_price <= 0) AS nonpositive_price,
           count(*) FILTER (WHERE country = 'UNKNOWN') AS blocked_country
    FROM web_order_feed
), pos AS (
    SELECT count(*) AS raw_rows, count(DISTINCT receipt_no) AS distinct_ids,
           count(*) FILTER (WHERE receipt_no IS NULL) AS null_ids,
           count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pos_receipt_feed)) AS repeated_rows,
           count(*) FILTER (WHERE loyalty_card_no IS NULL) AS null_customers,
           count(*) FILTER (WHERE sale_datetime IS NULL) AS null_times,
           count(*) FILTER (WHERE sale_datetime > CAST(:as_of AS TIMESTAMP)) AS future_rows,
           count(*) FILTER (WHERE qty <= 0) AS nonpositive_quantity,
           count(*) FILTER (WHERE item_price <= 0) AS nonpositive_price,
           count(*) FILTER (WHERE country = 'XX') AS blocked_country
    FROM pos_receipt_feed
)
SELECT 'WEB' AS sales_channel, measure, CAST(value AS BIGINT) AS value
FROM (UNPIVOT web ON raw_rows, distinct_ids, null_ids, repeated_rows, null_customers, null_times,
      future_rows, nonpositive_quantity, nonpositive_price, blocked_country INTO NAME measure VALUE value)
UNION ALL
SELECT 'POS', measure, CAST(value AS BIGINT)
FROM (UNPIVOT pos ON raw_rows, distinct_ids, null_ids, repeated_rows, null_customers, null_times,
      future_rows, nonpositive_quantity, nonpositive_price, blocked_country INTO NAME measure VALUE value)
