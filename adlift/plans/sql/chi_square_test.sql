, flagged AS (
  SELECT f.ad_exposed, f.txn_count >= m.median_txn_count AS high_freq
  FROM freq f CROSS JOIN freq_median m
), arms AS (SELECT DISTINCT ad_exposed FROM flagged), levels AS (SELECT DISTINCT high_freq FROM flagged),
cells AS (
  SELECT a.ad_exposed, l.high_freq,
         (SELECT count(*) FROM flagged x WHERE x.ad_exposed = a.ad_exposed AND x.high_freq = l.high_freq) AS o
  FROM arms a CROSS JOIN levels l
), margins AS (
  SELECT o, sum(o) OVER (PARTITION BY ad_exposed) * sum(o) OVER (PARTITION BY high_freq) / sum(o) OVER () AS e,
         ((SELECT count(*) FROM arms) - 1) * ((SELECT count(*) FROM levels) - 1) AS dof,
         sum(o) OVER () AS n
  FROM cells
), stat AS (
  SELECT CASE WHEN max(dof) = 0 THEN 0.0
              WHEN max(dof) = 1 THEN sum(greatest(abs(o - e) - 0.5, 0) * greatest(abs(o - e) - 0.5, 0) / e)
              ELSE sum((o - e) * (o - e) / e) END AS statistic,
         CAST(max(dof) AS INTEGER) AS dof, CAST(max(n) AS BIGINT) AS n
  FROM margins
), area AS (
  -- One degree of freedom: P(chi2 > x) = 1 - 2 * integral of the normal density over [0, sqrt(x)].
  SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
             * exp(-0.5 * (i * sqrt(statistic) / 2000.0) * (i * sqrt(statistic) / 2000.0)) / sqrt(2 * pi())
             * sqrt(statistic) / 2000.0 / 3) AS half
  FROM stat, range(0, 2001) r(i)
)
SELECT statistic, CASE WHEN dof = 0 THEN 1.0 WHEN dof = 1 THEN 1 - 2 * half END AS p_value, dof, n
FROM stat, area
