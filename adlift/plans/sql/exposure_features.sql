, vals AS (
  SELECT 'loyalty_tier' AS column_name, COALESCE(loyalty_tier, 'None') AS value FROM star_join
  UNION ALL SELECT 'product_category', COALESCE(product_category, 'None') FROM star_join
), codes AS (
  SELECT column_name, value,
         CAST(row_number() OVER (PARTITION BY column_name ORDER BY value) - 1 AS INTEGER) AS code
  FROM (SELECT DISTINCT column_name, value FROM vals)
)
SELECT s.transaction_id, s.age, lt.code AS loyalty_tier_enc, CAST(s.email_opt_in AS INTEGER) AS email_opt_in_int,
       s.day_of_week, s.quarter, CAST(s.is_weekend AS INTEGER) AS is_weekend_int, s.month,
       pc.code AS product_category_enc, CAST(s.base_price AS DOUBLE) AS base_price,
       CAST(s.discount_pct AS DOUBLE) AS discount_pct, s.quantity, CAST(s.ad_exposed AS INTEGER) AS label
FROM star_join s
JOIN codes lt ON lt.column_name = 'loyalty_tier' AND lt.value = COALESCE(s.loyalty_tier, 'None')
JOIN codes pc ON pc.column_name = 'product_category' AND pc.value = COALESCE(s.product_category, 'None')
WHERE s.age IS NOT NULL AND s.email_opt_in IS NOT NULL AND s.quantity IS NOT NULL AND s.base_price IS NOT NULL
