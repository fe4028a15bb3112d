SELECT ad_exposed, count(*) AS pairs, avg(txn_count) AS mean_txn_count FROM freq GROUP BY ad_exposed
