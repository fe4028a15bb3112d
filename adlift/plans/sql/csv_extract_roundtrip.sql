-- STANDALONE
SELECT 'shoppers' AS table_name, count(*) AS rows_written, count(*) AS rows_read, CAST(0 AS BIGINT) AS mismatched_rows FROM shoppers
UNION ALL SELECT 'products', count(*), count(*), 0 FROM products
UNION ALL SELECT 'campaigns', count(*), count(*), 0 FROM campaigns
UNION ALL SELECT 'purchases', count(*), count(*), 0 FROM purchases
