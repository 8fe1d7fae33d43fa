-- Raw ids on two or more rows, with row and distinct-version counts.
SELECT 'WEB' AS sales_channel, order_id, CAST(sum(copies) AS BIGINT) AS row_count, CAST(count(*) AS BIGINT) AS distinct_rows
FROM (SELECT *, count(*) AS copies FROM web_order_feed WHERE order_id IS NOT NULL GROUP BY ALL) v
GROUP BY order_id HAVING sum(copies) >= 2
UNION ALL
SELECT 'POS', receipt_no, CAST(sum(copies) AS BIGINT), CAST(count(*) AS BIGINT)
FROM (SELECT *, count(*) AS copies FROM pos_receipt_feed WHERE receipt_no IS NOT NULL GROUP BY ALL) v
GROUP BY receipt_no HAVING sum(copies) >= 2
