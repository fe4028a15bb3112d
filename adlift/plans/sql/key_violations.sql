-- STANDALONE
WITH
s AS (SELECT customer_id AS k, count(*) AS c, count(DISTINCT (customer_id, age, gender, region, loyalty_tier, signup_date, email_opt_in)) AS v FROM shoppers GROUP BY 1),
p AS (SELECT product_id AS k, count(*) AS c, count(DISTINCT (product_id, product_name, category, base_price, margin_pct, brand)) AS v FROM products GROUP BY 1),
m AS (SELECT campaign_id AS k, count(*) AS c, count(DISTINCT (campaign_id, campaign_name, channel, target_category, start_date, end_date, budget_usd, cpm, target_audience)) AS v FROM campaigns GROUP BY 1),
t AS (SELECT transaction_id AS k, count(*) AS c, count(DISTINCT (transaction_id, customer_id, product_id, transaction_date, quantity, unit_price, discount_pct, total_amount, channel, campaign_id, ad_exposed, ingested_at)) AS v FROM purchases GROUP BY 1),
allk AS (
  SELECT 'shoppers' AS table_name, * FROM s UNION ALL SELECT 'products', * FROM p
  UNION ALL SELECT 'campaigns', * FROM m UNION ALL SELECT 'purchases', * FROM t
)
SELECT table_name, CASE WHEN k IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS rule, k AS key_value,
       c AS row_count, CASE WHEN k IS NOT NULL THEN v END AS distinct_versions
FROM allk WHERE k IS NULL OR c > 1
