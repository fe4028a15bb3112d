-- STANDALONE
WITH pairs AS (
  SELECT CAST(transaction_date AS DATE) AS purchase_day, transaction_id,
         bool_or(epoch_us(ingested_at) < epoch_us(CAST(CAST(transaction_date AS DATE) AS TIMESTAMP)) + 8 * 86400000000) AS on_time
  FROM purchases GROUP BY 1, 2
)
SELECT purchase_day, count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE NOT on_time) AS late_only
FROM pairs GROUP BY 1
