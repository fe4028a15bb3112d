-- Star schema rebuilt from the raw extracts: current purchases, the three
-- dimensions (rejections, conflicting duplicates, dense keys by natural key)
-- and the purchase fact for calendar 2024.
WITH
cur AS (
  SELECT transaction_id, customer_id, product_id, transaction_date, quantity, unit_price,
         discount_pct, total_amount, channel, campaign_id,
         COALESCE(ad_exposed, false) AS ad_exposed, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) AS rn
        FROM purchases)
  WHERE rn = 1
),
cust_tagged AS (
  SELECT customer_id, age, gender, region, loyalty_tier, signup_date, email_opt_in,
         CASE WHEN customer_id IS NULL THEN 'null_key'
              WHEN length(customer_id) > 10 THEN 'too_long:customer_id'
              WHEN length(gender) > 10 THEN 'too_long:gender'
              WHEN length(region) > 100 THEN 'too_long:region'
              WHEN length(loyalty_tier) > 20 THEN 'too_long:loyalty_tier' END AS reason
  FROM shoppers
),
cust_distinct AS (
  SELECT DISTINCT customer_id, age, gender, region, loyalty_tier, signup_date, email_opt_in
  FROM cust_tagged WHERE reason IS NULL
),
cust_conflict AS (
  SELECT customer_id FROM cust_distinct GROUP BY customer_id HAVING count(*) > 1
),
dim_customer AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_sk, *
  FROM cust_distinct WHERE customer_id NOT IN (SELECT customer_id FROM cust_conflict)
),
prod_tagged AS (
  SELECT product_id, product_name, category, base_price, margin_pct, brand,
         CASE WHEN product_id IS NULL THEN 'null_key'
              WHEN length(product_id) > 10 THEN 'too_long:product_id'
              WHEN length(product_name) > 255 THEN 'too_long:product_name'
              WHEN length(category) > 50 THEN 'too_long:category'
              WHEN length(brand) > 255 THEN 'too_long:brand' END AS reason
  FROM products
),
prod_distinct AS (
  SELECT DISTINCT product_id, product_name, category, base_price, margin_pct, brand
  FROM prod_tagged WHERE reason IS NULL
),
prod_conflict AS (
  SELECT product_id FROM prod_distinct GROUP BY product_id HAVING count(*) > 1
),
dim_product AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_sk, *
  FROM prod_distinct WHERE product_id NOT IN (SELECT product_id FROM prod_conflict)
),
camp_tagged AS (
  SELECT campaign_id, campaign_name, channel, target_category, start_date, end_date, budget_usd,
         cpm, target_audience,
         CASE WHEN campaign_id IS NULL THEN 'null_key'
              WHEN length(campaign_id) > 10 THEN 'too_long:campaign_id'
              WHEN length(campaign_name) > 255 THEN 'too_long:campaign_name'
              WHEN length(channel) > 50 THEN 'too_long:channel'
              WHEN length(target_category) > 50 THEN 'too_long:target_category'
              WHEN length(target_audience) > 50 THEN 'too_long:target_audience' END AS reason
  FROM campaigns
),
camp_distinct AS (
  SELECT DISTINCT campaign_id, campaign_name, channel, target_category, start_date, end_date,
         budget_usd, cpm, target_audience
  FROM camp_tagged WHERE reason IS NULL
),
camp_conflict AS (
  SELECT campaign_id FROM camp_distinct GROUP BY campaign_id HAVING count(*) > 1
),
dim_campaign AS (
  SELECT CAST(row_number() OVER (ORDER BY campaign_id) AS BIGINT) AS campaign_sk, *
  FROM camp_distinct WHERE campaign_id NOT IN (SELECT campaign_id FROM camp_conflict)
),
fact AS (
  SELECT CAST(row_number() OVER (ORDER BY c.transaction_id) AS BIGINT) AS transaction_sk,
         c.transaction_id, dc.customer_sk, dp.product_sk, dm.campaign_sk,
         CAST(strftime(CAST(c.transaction_date AS DATE), '%Y%m%d') AS INTEGER) AS date_sk,
         c.quantity, c.unit_price, c.discount_pct, c.total_amount, c.channel, c.ad_exposed
  FROM cur c
  LEFT JOIN dim_customer dc ON c.customer_id = dc.customer_id
  LEFT JOIN dim_product dp ON c.product_id = dp.product_id
  LEFT JOIN dim_campaign dm ON c.campaign_id = dm.campaign_id
  WHERE CAST(c.transaction_date AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
),
fwc AS (
  SELECT f.transaction_id, f.customer_sk, f.total_amount, f.ad_exposed, f.date_sk,
         m.campaign_id, m.campaign_name, m.channel, m.target_category, m.budget_usd
  FROM fact f LEFT JOIN dim_campaign m ON f.campaign_sk = m.campaign_sk
),
dim_date AS (
  SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_sk, CAST(d AS DATE) AS full_date,
         CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
         CAST(month(d) AS INTEGER) AS month, strftime(d, '%B') AS month_name,
         CAST(weekofyear(d) AS INTEGER) AS week, CAST(isodow(d) - 1 AS INTEGER) AS day_of_week,
         strftime(d, '%A') AS day_name, isodow(d) >= 6 AS is_weekend
  FROM range(DATE '2024-01-01', DATE '2025-01-01', INTERVAL 1 DAY) t(d)
),
freq AS (
  SELECT customer_sk, ad_exposed, count(*) AS txn_count
  FROM fact WHERE customer_sk IS NOT NULL GROUP BY customer_sk, ad_exposed
),
freq_median AS (
  SELECT count(*) AS pairs, CAST(quantile_cont(txn_count, 0.5) AS DOUBLE) AS median_txn_count FROM freq
),
star_join AS (
  SELECT f.transaction_id, f.ad_exposed, f.discount_pct, f.quantity, f.total_amount, c.age,
         c.loyalty_tier, c.email_opt_in, d.day_of_week, d.quarter, d.is_weekend, d.month,
         p.category AS product_category, p.base_price
  FROM fact f
  JOIN dim_customer c ON f.customer_sk = c.customer_sk
  JOIN dim_date d ON f.date_sk = d.date_sk
  JOIN dim_product p ON f.product_sk = p.product_sk
),
