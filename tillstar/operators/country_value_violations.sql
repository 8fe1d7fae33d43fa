-- Raw country values outside the accepted codes, exact text.
SELECT 'WEB' AS sales_channel, country, CAST(count(*) AS BIGINT) AS row_count
FROM web_order_feed
WHERE country IS NOT NULL AND country NOT IN ('US', 'UK', 'DE', 'FR', 'CA', 'AU', 'IN', 'NL', 'ES', 'JP')
GROUP BY country
UNION ALL
SELECT 'POS', country, CAST(count(*) AS BIGINT)
FROM pos_receipt_feed
WHERE country IS NOT NULL AND country NOT IN ('US', 'UK', 'DE', 'FR', 'CA', 'AU', 'IN', 'NL', 'ES', 'JP')
GROUP BY country
