, reached AS (SELECT DISTINCT customer_sk, campaign_id FROM fwc WHERE ad_exposed AND customer_sk IS NOT NULL AND campaign_id IS NOT NULL),
sizes AS (SELECT campaign_id, count(*) AS n FROM reached GROUP BY 1),
shared AS (
  SELECT a.campaign_id AS a, b.campaign_id AS b, count(*) AS n
  FROM reached a JOIN reached b ON a.customer_sk = b.customer_sk AND a.campaign_id < b.campaign_id GROUP BY 1, 2
)
SELECT s.a, s.b, x.n, y.n, s.n, s.n / (x.n + y.n - s.n)
FROM shared s JOIN sizes x ON x.campaign_id = s.a JOIN sizes y ON y.campaign_id = s.b
