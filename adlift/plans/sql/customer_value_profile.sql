, sales AS (
  SELECT CAST(strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS day, f.ad_exposed, f.total_amount, f.customer_sk,
         CASE lower(trim(replace(replace(p.category, '-', ' '), '_', ' ')))
              WHEN 'electronics' THEN 'Electronics' WHEN 'apparel' THEN 'Apparel' WHEN 'grocery' THEN 'Grocery'
              WHEN 'home & garden' THEN 'Home & Garden' WHEN 'home and garden' THEN 'Home & Garden'
              WHEN 'toys' THEN 'Toys' WHEN 'beauty' THEN 'Beauty' ELSE p.category END AS category
  FROM fact f LEFT JOIN dim_product p ON f.product_sk = p.product_sk
)
, sums AS (
  SELECT c.customer_id, c.customer_sk, count(s.day) AS n, count(*) FILTER (s.ad_exposed) AS exposed, min(s.day) AS a, max(s.day) AS b,
         coalesce(sum(s.total_amount), 0) AS spend
  FROM dim_customer c LEFT JOIN sales s ON s.customer_sk = c.customer_sk GROUP BY 1, 2
),
tops AS (
  SELECT customer_sk, category, row_number() OVER (PARTITION BY customer_sk ORDER BY count(*) DESC, category) AS rn
  FROM sales WHERE category IS NOT NULL GROUP BY 1, 2
)
SELECT customer_id, n, exposed, a, b, spend, category, 1 + 10 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ()
FROM sums LEFT JOIN tops ON tops.customer_sk = sums.customer_sk AND rn = 1
