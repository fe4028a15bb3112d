, c AS (
  SELECT p.category,
         count(*) FILTER (WHERE f.ad_exposed) AS exposed_purchases,
         count(*) FILTER (WHERE NOT f.ad_exposed) AS organic_purchases,
         CAST(sum(f.total_amount) FILTER (WHERE f.ad_exposed) AS DOUBLE) / count(f.total_amount) FILTER (WHERE f.ad_exposed) AS e,
         CAST(sum(f.total_amount) FILTER (WHERE NOT f.ad_exposed) AS DOUBLE) / count(f.total_amount) FILTER (WHERE NOT f.ad_exposed) AS o
  FROM fact f LEFT JOIN dim_product p ON f.product_sk = p.product_sk
  GROUP BY p.category
)
SELECT category, exposed_purchases, organic_purchases, e AS exposed_avg_order_value, o AS organic_avg_order_value,
       CASE WHEN o <> 0 THEN round_even((e - o) / o * 100.0 * 100.0, 0) / 100.0 END AS lift_pct
FROM c
