, vals AS (
  SELECT 'loyalty_tier' AS column_name, COALESCE(loyalty_tier, 'None') AS value FROM star_join
  UNION ALL SELECT 'product_category', COALESCE(product_category, 'None') FROM star_join
)
SELECT column_name, value,
       CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code,
       count(*) AS rows
FROM vals GROUP BY column_name, value
