, lt AS (
  SELECT campaign_id, campaign_name, channel, target_category, budget_usd,
         count(*) AS attributed_transactions,
         CAST(COALESCE(sum(total_amount), 0) AS DOUBLE) AS attributed_revenue
  FROM fwc
  WHERE ad_exposed AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND channel IS NOT NULL
    AND target_category IS NOT NULL AND budget_usd IS NOT NULL
  GROUP BY campaign_id, campaign_name, channel, target_category, budget_usd
), exposed AS (
  SELECT * FROM fwc WHERE ad_exposed AND customer_sk IS NOT NULL
), n AS (
  SELECT customer_sk, count(DISTINCT campaign_id) AS num_campaigns FROM exposed GROUP BY customer_sk
), sums AS (
  SELECT e.campaign_id, e.campaign_name, e.channel, e.target_category, e.budget_usd,
         round_even(sum(1.0 / n.num_campaigns) * 10.0, 0) / 10.0 AS t,
         round_even(sum(CAST(COALESCE(e.total_amount, 0) AS DOUBLE) / n.num_campaigns) * 100.0, 0) / 100.0 AS r
  FROM exposed e JOIN n ON e.customer_sk = n.customer_sk
  WHERE e.campaign_id IS NOT NULL AND e.campaign_name IS NOT NULL AND e.channel IS NOT NULL
    AND e.target_category IS NOT NULL AND e.budget_usd IS NOT NULL
  GROUP BY e.campaign_id, e.campaign_name, e.channel, e.target_category, e.budget_usd
), results AS (
  SELECT campaign_id, campaign_name, channel, target_category, budget_usd,
         CAST(attributed_transactions AS DOUBLE) AS attributed_transactions, attributed_revenue,
         round_even(attributed_revenue / attributed_transactions * 100.0, 0) / 100.0 AS avg_order_value,
         CASE WHEN budget_usd <> 0
              THEN round_even(attributed_revenue / CAST(budget_usd AS DOUBLE) * 10000.0, 0) / 10000.0 END AS roas,
         'last_touch' AS attribution_model
  FROM lt
  UNION ALL
  SELECT campaign_id, campaign_name, channel, target_category, budget_usd, t, r,
         CASE WHEN t <> 0 THEN round_even(r / t * 100.0, 0) / 100.0 END,
         CASE WHEN budget_usd <> 0 THEN round_even(r / CAST(budget_usd AS DOUBLE) * 10000.0, 0) / 10000.0 END,
         'linear_mta'
  FROM sums
)
SELECT * FROM results
