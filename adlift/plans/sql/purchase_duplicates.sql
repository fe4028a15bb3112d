-- STANDALONE
SELECT transaction_id, count(*) AS deliveries,
       count(DISTINCT (transaction_id, customer_id, product_id, transaction_date, quantity, unit_price, discount_pct, total_amount, channel, campaign_id, ad_exposed, ingested_at)) AS distinct_versions,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at,
       count(DISTINCT (transaction_id, customer_id, product_id, transaction_date, quantity, unit_price, discount_pct, total_amount, channel, campaign_id, ad_exposed, ingested_at)) > 1 AS corrected
FROM purchases GROUP BY transaction_id HAVING count(*) > 1
