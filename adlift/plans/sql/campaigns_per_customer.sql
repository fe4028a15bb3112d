SELECT customer_sk, count(DISTINCT campaign_id) AS num_campaigns
FROM fwc WHERE ad_exposed AND customer_sk IS NOT NULL GROUP BY customer_sk
