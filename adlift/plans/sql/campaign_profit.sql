, lines AS (
  SELECT f.*, f.total_amount - f.quantity * p.base_price * (1 - p.margin_pct) AS profit
  FROM fact f LEFT JOIN dim_product p ON f.product_sk = p.product_sk WHERE f.ad_exposed
),
totals AS (
  SELECT c.campaign_id, c.budget_usd, c.budget_usd / nullif(CAST(c.cpm AS DOUBLE), 0) * 1000 AS impressions,
         count(l.transaction_id) AS purchases, count(DISTINCT l.customer_sk) AS customers,
         count(l.transaction_id) - count(l.profit) AS unpriced, coalesce(sum(l.profit), 0) AS profit
  FROM dim_campaign c LEFT JOIN lines l ON l.campaign_sk = c.campaign_sk GROUP BY ALL
)
SELECT campaign_id, budget_usd, impressions, purchases, customers, CAST(budget_usd AS DOUBLE) / nullif(customers, 0),
       purchases / nullif(impressions, 0) * 1000, unpriced, profit, profit - budget_usd
FROM totals
