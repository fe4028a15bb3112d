, g AS (
  SELECT ad_exposed, count(*) AS txn_count,
         sum(CAST(total_amount * 100 AS HUGEINT)) AS cents, count(total_amount) AS n
  FROM fact GROUP BY ad_exposed
)
SELECT ad_exposed, txn_count,
       CASE WHEN n > 0 THEN CAST(CAST(sign(cents) * ((2 * abs(cents) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(16,2)) END AS avg_order_value,
       CASE WHEN n > 0 THEN CAST(CAST(cents AS DECIMAL(38,0)) / 100 AS DECIMAL(22,2)) END AS total_revenue
FROM g
