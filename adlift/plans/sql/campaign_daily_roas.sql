, daily AS (
  SELECT m.campaign_id, strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d')::DATE AS day, count(*) AS purchases,
         COALESCE(sum(f.total_amount), 0) AS rev, any_value(m.budget_usd) AS budget_usd
  FROM fact f JOIN dim_campaign m ON f.campaign_sk = m.campaign_sk
  WHERE f.ad_exposed
  GROUP BY m.campaign_id, f.date_sk
)
SELECT campaign_id, day, purchases, CAST(rev AS DOUBLE) AS revenue,
       CAST(sum(rev) OVER (PARTITION BY campaign_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_revenue,
       CASE WHEN budget_usd <> 0 THEN round_even(CAST(sum(rev) OVER (PARTITION BY campaign_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) / CAST(budget_usd AS DOUBLE) * 10000.0, 0) / 10000.0 END AS cumulative_roas
FROM daily
