, ch AS (
  SELECT COALESCE(channel, 'organic') AS channel, count(*) AS txn_count,
         CAST(COALESCE(sum(total_amount), 0) AS DOUBLE) AS total_revenue,
         CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_aov
  FROM fwc GROUP BY 1
), base AS (SELECT avg_aov AS b FROM ch WHERE channel = 'organic')
SELECT channel, txn_count, total_revenue, avg_aov,
       CASE WHEN b <> 0 THEN round_even((avg_aov - b) / b * 100.0 * 100.0, 0) / 100.0 END AS lift_vs_organic_pct
FROM ch LEFT JOIN base ON true
