-- STANDALONE
SELECT transaction_id, CAST(row_number() OVER (ORDER BY transaction_id) AS BIGINT) AS transaction_sk
FROM (SELECT DISTINCT transaction_id FROM purchases)
