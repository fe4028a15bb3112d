, cdays AS (
  SELECT customer_sk, strptime(CAST(date_sk AS VARCHAR), '%Y%m%d')::DATE AS day,
         bool_or(ad_exposed) AS exposed, bool_or(NOT ad_exposed) AS organic
  FROM fact WHERE customer_sk IS NOT NULL GROUP BY 1, 2
), nxt AS (
  SELECT *, COALESCE(date_diff('day', day, lead(day) OVER (PARTITION BY customer_sk ORDER BY day)) <= 30, false) AS rep
  FROM cdays
), obs AS (SELECT * FROM nxt WHERE day <= DATE '2024-12-31' - INTERVAL 30 DAY)
SELECT true AS ad_exposed, count(*) AS purchase_days, count(*) FILTER (WHERE rep) AS repeat_days,
       count(*) FILTER (WHERE rep) / count(*) AS repeat_share
FROM obs WHERE exposed
UNION ALL
SELECT false, count(*), count(*) FILTER (WHERE rep), count(*) FILTER (WHERE rep) / count(*) FROM obs WHERE organic
