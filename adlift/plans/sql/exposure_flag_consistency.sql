, states AS (
  SELECT ad_exposed,
         CASE WHEN campaign_id IS NULL THEN 'none'
              WHEN campaign_id IN (SELECT campaign_id FROM campaigns WHERE campaign_id IS NOT NULL) THEN 'known'
              ELSE 'unknown' END AS campaign_state
  FROM cur
)
SELECT ad_exposed, campaign_state, count(*) AS row_count,
       (ad_exposed AND campaign_state = 'known') OR (NOT ad_exposed AND campaign_state = 'none') AS consistent
FROM states GROUP BY 1, 2
