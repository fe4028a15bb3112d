, sales AS (
  SELECT CAST(strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS day, f.ad_exposed, f.total_amount, f.customer_sk,
         CASE lower(trim(replace(replace(p.category, '-', ' '), '_', ' ')))
              WHEN 'electronics' THEN 'Electronics' WHEN 'apparel' THEN 'Apparel' WHEN 'grocery' THEN 'Grocery'
              WHEN 'home & garden' THEN 'Home & Garden' WHEN 'home and garden' THEN 'Home & Garden'
              WHEN 'toys' THEN 'Toys' WHEN 'beauty' THEN 'Beauty' ELSE p.category END AS category
  FROM fact f LEFT JOIN dim_product p ON f.product_sk = p.product_sk
)
, daily AS (SELECT day, category, sum(total_amount) AS s FROM sales WHERE total_amount IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2),
periods AS (
  SELECT campaign_id, start_date, end_date, start_date - CAST(end_date - start_date + 1 AS INTEGER) AS base_date,
         trim(target_category) AS target FROM dim_campaign
),
sums AS (
  SELECT p.campaign_id, coalesce(sum(s) FILTER (category = target AND day >= start_date), 0) AS t,
         coalesce(sum(s) FILTER (category = target AND day < start_date), 0) AS tb,
         coalesce(sum(s) FILTER (category <> target AND day >= start_date), 0) AS o,
         coalesce(sum(s) FILTER (category <> target AND day < start_date), 0) AS ob, any_value(base_date) AS b, any_value(end_date) AS e
  FROM periods p LEFT JOIN daily d ON d.day BETWEEN p.base_date AND p.end_date GROUP BY 1
)
SELECT campaign_id, t, tb, o, ob,
       CASE WHEN t <> 0 AND tb <> 0 AND o <> 0 AND ob <> 0 AND b >= DATE '2024-01-01' AND e <= DATE '2024-12-31'
            THEN (CAST(t AS DOUBLE) / CAST(tb AS DOUBLE) / (CAST(o AS DOUBLE) / CAST(ob AS DOUBLE)) - 1) * 100 END
FROM sums
