, tiers(name) AS (VALUES ('Bronze'), ('Silver'), ('Gold'), ('Platinum'), ('Unknown')),
members AS (
  SELECT customer_sk, coalesce((SELECT name FROM tiers WHERE lower(name) = lower(trim(loyalty_tier))), 'Unknown') AS tier
  FROM dim_customer
),
reached AS (
  SELECT f.campaign_sk, m.tier, count(DISTINCT f.customer_sk) AS n
  FROM fact f JOIN members m ON f.customer_sk = m.customer_sk WHERE f.ad_exposed GROUP BY ALL
)
SELECT c.campaign_id, t.name, c.target_audience,
       CASE c.target_audience WHEN 'all' THEN true WHEN 'loyalty_gold' THEN t.name = 'Gold' END,
       coalesce(r.n, 0), (SELECT count(*) FROM members WHERE tier = t.name),
       coalesce(r.n, 0) / nullif((SELECT count(*) FROM members WHERE tier = t.name), 0),
       coalesce(r.n, 0) / nullif((SELECT sum(n) FROM reached x WHERE x.campaign_sk = c.campaign_sk), 0)
FROM dim_campaign c CROSS JOIN tiers t
LEFT JOIN reached r ON r.campaign_sk = c.campaign_sk AND r.tier = t.name
