, tagged AS (
  SELECT c.transaction_id, c.transaction_date,
         (SELECT min(m.campaign_id) FROM dim_campaign m
           WHERE CAST(c.transaction_date AS DATE) BETWEEN m.start_date AND m.end_date) AS tagged_campaign_id
  FROM cur c
)
SELECT transaction_id, transaction_date, tagged_campaign_id, tagged_campaign_id IS NOT NULL AS tagged_exposed
FROM tagged
