, flagged AS (
  SELECT f.ad_exposed, f.txn_count >= m.median_txn_count AS high_freq
  FROM freq f CROSS JOIN freq_median m
), arms AS (SELECT DISTINCT ad_exposed FROM flagged), levels AS (SELECT DISTINCT high_freq FROM flagged)
SELECT a.ad_exposed, l.high_freq,
       (SELECT count(*) FROM flagged x WHERE x.ad_exposed = a.ad_exposed AND x.high_freq = l.high_freq) AS pairs
FROM arms a CROSS JOIN levels l
