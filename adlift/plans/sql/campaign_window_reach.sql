, counted AS (
  SELECT m.campaign_id,
         CAST(CASE WHEN m.end_date >= m.start_date THEN date_diff('day', m.start_date, m.end_date) + 1 ELSE 0 END AS INTEGER) AS active_days,
         (SELECT count(*) FROM fact f
           WHERE strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d')::DATE BETWEEN m.start_date AND m.end_date) AS window_purchases,
         (SELECT count(*) FROM fact f WHERE f.campaign_sk = m.campaign_sk AND f.ad_exposed) AS exposed_purchases
  FROM dim_campaign m
)
SELECT campaign_id, active_days, window_purchases, exposed_purchases,
       CASE WHEN window_purchases <> 0 THEN exposed_purchases / window_purchases END AS exposure_share
FROM counted
