, lt AS (
  SELECT campaign_id, campaign_name, channel, target_category, budget_usd,
         count(*) AS attributed_transactions,
         CAST(COALESCE(sum(total_amount), 0) AS DOUBLE) AS attributed_revenue
  FROM fwc
  WHERE ad_exposed AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL AND channel IS NOT NULL
    AND target_category IS NOT NULL AND budget_usd IS NOT NULL
  GROUP BY campaign_id, campaign_name, channel, target_category, budget_usd
)
SELECT campaign_id, campaign_name, channel, target_category, budget_usd, attributed_transactions,
       attributed_revenue,
       round_even(attributed_revenue / attributed_transactions * 100.0, 0) / 100.0 AS avg_order_value,
       CASE WHEN budget_usd <> 0
            THEN round_even(attributed_revenue / CAST(budget_usd AS DOUBLE) * 10000.0, 0) / 10000.0 END AS roas,
       'last_touch' AS attribution_model
FROM lt
