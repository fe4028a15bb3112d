-- STANDALONE
SELECT 'shoppers' AS table_name, CAST(1000 AS BIGINT) AS min_rows,
       CASE WHEN count(*) >= 1000 THEN 'ok' ELSE 'too_few_rows' END AS status FROM shoppers
UNION ALL SELECT 'products', 100, CASE WHEN count(*) >= 100 THEN 'ok' ELSE 'too_few_rows' END FROM products
UNION ALL SELECT 'campaigns', 5, CASE WHEN count(*) >= 5 THEN 'ok' ELSE 'too_few_rows' END FROM campaigns
UNION ALL SELECT 'purchases', 10000, CASE WHEN count(*) >= 10000 THEN 'ok' ELSE 'too_few_rows' END FROM purchases
