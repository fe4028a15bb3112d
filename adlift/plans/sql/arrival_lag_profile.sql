-- STANDALONE
WITH lags AS (
  SELECT CAST(date_diff('day', CAST(transaction_date AS DATE),
                        CAST(timezone('UTC', ingested_at) AS DATE)) AS INTEGER) AS lag_days
  FROM purchases
), h AS (SELECT lag_days, count(*) AS row_count FROM lags GROUP BY lag_days)
SELECT lag_days, row_count,
       sum(row_count) OVER (ORDER BY lag_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(row_count) OVER () AS cumulative_share
FROM h
