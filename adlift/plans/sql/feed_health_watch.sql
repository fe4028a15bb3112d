-- STANDALONE
WITH rows_by_day AS (
  SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS d, * FROM purchases
), days AS (
  SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS d FROM rows_by_day
), wide AS (
  SELECT days.d, count(r.d) AS n, count(*) FILTER (r.ad_exposed) AS e, count(r.campaign_id) FILTER (r.ad_exposed) AS campaign,
         count(r.customer_id) AS customer, count(r.product_id) AS product, count(r.quantity) AS quantity,
         count(r.total_amount) AS amount, count(r.channel) AS channel, count(r.ad_exposed) AS exposed
  FROM days LEFT JOIN rows_by_day r ON r.d = days.d GROUP BY 1
), long AS (
  SELECT d, 'rows' AS metric, CAST(n AS DOUBLE) AS v FROM wide
  UNION ALL SELECT d, 'customer_id', customer / nullif(n, 0) FROM wide
  UNION ALL SELECT d, 'product_id', product / nullif(n, 0) FROM wide
  UNION ALL SELECT d, 'quantity', quantity / nullif(n, 0) FROM wide
  UNION ALL SELECT d, 'total_amount', amount / nullif(n, 0) FROM wide
  UNION ALL SELECT d, 'channel', channel / nullif(n, 0) FROM wide
  UNION ALL SELECT d, 'ad_exposed', exposed / nullif(n, 0) FROM wide
  UNION ALL SELECT d, 'campaign_id', campaign / nullif(e, 0) FROM wide
), medians AS (
  SELECT a.d, a.metric, any_value(a.v) AS v, CASE WHEN count(b.v) = 4 THEN median(b.v) END AS m
  FROM long a LEFT JOIN long b ON a.metric = b.metric AND a.d - b.d IN (7, 14, 21, 28) GROUP BY 1, 2
)
SELECT d, metric, v, m, abs(v - m) > 0.25 * m FROM medians
