, buys AS (
  SELECT transaction_id, coalesce(CAST(customer_sk AS VARCHAR), 'row ' || transaction_sk) AS customer, campaign_sk, ad_exposed,
         coalesce(total_amount, 0) AS amount, CAST(strptime(CAST(date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS day, transaction_sk
  FROM fact
), touches AS (
  SELECT DISTINCT customer, campaign_sk, day FROM buys WHERE ad_exposed AND campaign_sk IS NOT NULL
), latest AS (
  SELECT b.transaction_sk, any_value(b.amount) AS amount, t.campaign_sk, pow(2, -min(b.day - t.day) / 7.0) AS w
  FROM buys b LEFT JOIN touches t ON b.customer = t.customer AND b.day - t.day BETWEEN 0 AND 30
  GROUP BY b.transaction_sk, t.campaign_sk
), shares AS (
  SELECT campaign_sk, amount, coalesce(w / sum(w) OVER (PARTITION BY transaction_sk), 1) AS share FROM latest
), credit AS (
  SELECT campaign_sk, sum(share) AS n, sum(share * CAST(amount AS DOUBLE)) AS revenue FROM shares GROUP BY 1
), targets AS (
  SELECT campaign_sk, campaign_id, CAST(budget_usd AS DOUBLE) AS budget FROM dim_campaign
  UNION ALL SELECT NULL, 'unattributed', NULL
)
SELECT campaign_id, coalesce(n, 0), coalesce(revenue, 0), coalesce(revenue, 0) / nullif(budget, 0)
FROM targets t LEFT JOIN credit c ON t.campaign_sk IS NOT DISTINCT FROM c.campaign_sk
