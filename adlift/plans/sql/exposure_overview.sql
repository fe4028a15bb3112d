SELECT count(*) AS total_purchases,
       count(*) FILTER (WHERE ad_exposed) AS exposed_purchases,
       count(*) FILTER (WHERE NOT ad_exposed) AS organic_purchases,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE ad_exposed) * 100.0 / count(*) END AS exposed_pct,
       CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE NOT ad_exposed) * 100.0 / count(*) END AS organic_pct,
       CAST(sum(total_amount) AS DOUBLE) / count(total_amount) AS avg_order_value,
       CAST(sum(total_amount) FILTER (WHERE ad_exposed) AS DOUBLE) / count(total_amount) FILTER (WHERE ad_exposed) AS exposed_avg_order_value,
       CAST(sum(total_amount) FILTER (WHERE NOT ad_exposed) AS DOUBLE) / count(total_amount) FILTER (WHERE NOT ad_exposed) AS organic_avg_order_value
FROM fact
