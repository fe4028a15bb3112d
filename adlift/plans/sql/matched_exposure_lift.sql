, sales AS (
  SELECT CAST(strptime(CAST(f.date_sk AS VARCHAR), '%Y%m%d') AS DATE) AS day, f.ad_exposed, f.total_amount, f.customer_sk,
         CASE lower(trim(replace(replace(p.category, '-', ' '), '_', ' ')))
              WHEN 'electronics' THEN 'Electronics' WHEN 'apparel' THEN 'Apparel' WHEN 'grocery' THEN 'Grocery'
              WHEN 'home & garden' THEN 'Home & Garden' WHEN 'home and garden' THEN 'Home & Garden'
              WHEN 'toys' THEN 'Toys' WHEN 'beauty' THEN 'Beauty' ELSE p.category END AS category
  FROM fact f LEFT JOIN dim_product p ON f.product_sk = p.product_sk
)
, groups AS (
  SELECT day, category, count(*) FILTER (ad_exposed) AS ne, count(*) FILTER (NOT ad_exposed) AS no,
         avg(total_amount) FILTER (ad_exposed) AS me, avg(total_amount) FILTER (NOT ad_exposed) AS mo,
         var_samp(total_amount) FILTER (ad_exposed) AS ve, var_samp(total_amount) FILTER (NOT ad_exposed) AS vo
  FROM sales WHERE total_amount IS NOT NULL AND category IS NOT NULL GROUP BY 1, 2
), matched AS (SELECT *, ne / sum(ne) OVER () AS w FROM groups WHERE ne >= 2 AND no >= 2)
SELECT coalesce(sum(ne), 0), (SELECT coalesce(sum(ne), 0) FROM groups) - coalesce(sum(ne), 0), sum(w * me), sum(w * mo),
       (sum(w * me) - sum(w * mo)) / nullif(sum(w * mo), 0) * 100, sqrt(sum(w * w * (ve / ne + vo / no)))
FROM matched
