, wide AS (
  SELECT d.month, c.region, p.category, coalesce(m.channel, 'organic') AS ad_channel,
         f.customer_sk, f.ad_exposed, f.total_amount
  FROM fact f JOIN dim_date d ON f.date_sk = d.date_sk
  LEFT JOIN dim_customer c ON f.customer_sk = c.customer_sk
  LEFT JOIN dim_product p ON f.product_sk = p.product_sk
  LEFT JOIN dim_campaign m ON f.campaign_sk = m.campaign_sk
)
SELECT month, region, category, ad_channel, grouping(month) = 1, grouping(region) = 1,
       grouping(category) = 1, grouping(ad_channel) = 1,
       count(*), count(*) FILTER (ad_exposed), count(DISTINCT customer_sk), coalesce(sum(total_amount), 0)
FROM wide GROUP BY CUBE(month, region, category, ad_channel)
