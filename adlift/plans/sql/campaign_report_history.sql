, dates AS (SELECT CAST(d AS DATE) AS report_date FROM range(DATE '2024-02-01', DATE '2025-01-02', INTERVAL 1 MONTH) t(d)),
known AS (
  SELECT report_date, p.*, row_number() OVER (PARTITION BY report_date, transaction_id ORDER BY ingested_at DESC) AS rn
  FROM dates JOIN purchases p ON p.ingested_at < CAST(report_date AS TIMESTAMP) AT TIME ZONE 'UTC'
),
reported AS (
  SELECT report_date, campaign_id, count(*) AS n, sum(total_amount) AS revenue FROM known
  WHERE rn = 1 AND ad_exposed AND transaction_date >= DATE '2024-01-01' AND transaction_date < report_date GROUP BY 1, 2
),
settled AS (
  SELECT report_date, campaign_id, count(*) AS n, sum(total_amount) AS revenue
  FROM dates JOIN cur ON transaction_date >= DATE '2024-01-01' AND transaction_date < report_date WHERE ad_exposed GROUP BY 1, 2
)
SELECT d.report_date, c.campaign_id, coalesce(r.n, 0), coalesce(r.revenue, 0), coalesce(s.n, 0), coalesce(s.revenue, 0)
FROM dates d CROSS JOIN dim_campaign c
LEFT JOIN reported r ON r.report_date = d.report_date AND r.campaign_id = c.campaign_id
LEFT JOIN settled s ON s.report_date = d.report_date AND s.campaign_id = c.campaign_id
