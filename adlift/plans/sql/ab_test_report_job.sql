, s AS (
  SELECT count(total_amount) FILTER (WHERE ad_exposed) AS n1,
         count(total_amount) FILTER (WHERE NOT ad_exposed) AS n0,
         CAST(sum(total_amount) FILTER (WHERE ad_exposed) AS DOUBLE) / count(total_amount) FILTER (WHERE ad_exposed) AS m1,
         CAST(sum(total_amount) FILTER (WHERE NOT ad_exposed) AS DOUBLE) / count(total_amount) FILTER (WHERE NOT ad_exposed) AS m0,
         var_samp(CAST(total_amount AS DOUBLE)) FILTER (WHERE ad_exposed) AS v1,
         var_samp(CAST(total_amount AS DOUBLE)) FILTER (WHERE NOT ad_exposed) AS v0
  FROM fact
), ab AS (
  SELECT *, v1 / n1 AS a, v0 / n0 AS b, n1 >= 2 AND n0 >= 2 AND v1 / n1 + v0 / n0 > 0 AS ok FROM s
), st AS (
  SELECT n1, n0, m1, m0,
         CASE WHEN ok THEN (m1 - m0) / sqrt(a + b) END AS t_statistic,
         CASE WHEN ok THEN (a + b) * (a + b) / (a * a / (n1 - 1) + b * b / (n0 - 1)) END AS df
  FROM ab
), t_area AS (
  -- Simpson's rule over [0, |t|] with 2000 intervals of the Student t density.
  SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
             * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
             * pow(1 + (i * abs(t_statistic) / 2000.0) * (i * abs(t_statistic) / 2000.0) / df, -(df + 1) / 2)
             * abs(t_statistic) / 2000.0 / 3) AS half
  FROM st, range(0, 2001) r(i)
), flagged AS (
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
), c_area AS (
  -- One degree of freedom: P(chi2 > x) = 1 - 2 * integral of the normal density over [0, sqrt(x)].
  SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
             * exp(-0.5 * (i * sqrt(statistic) / 2000.0) * (i * sqrt(statistic) / 2000.0)) / sqrt(2 * pi())
             * sqrt(statistic) / 2000.0 / 3) AS half
  FROM stat, range(0, 2001) r(i)
), welch AS (
  SELECT m1, m0, t_statistic, CASE WHEN t_statistic IS NOT NULL THEN 1 - 2 * half END AS p FROM st, t_area
), chi AS (
  SELECT statistic, CASE WHEN dof = 0 THEN 1.0 WHEN dof = 1 THEN 1 - 2 * half END AS p FROM stat, c_area
), arm AS (
  SELECT avg(txn_count) FILTER (WHERE ad_exposed) AS fe, avg(txn_count) FILTER (WHERE NOT ad_exposed) AS fo FROM freq
)
SELECT 'Welch t-test (AOV)' AS test, 'Avg Order Value' AS metric,
       round_even(m1 * 100.0, 0) / 100.0 AS exposed_value, round_even(m0 * 100.0, 0) / 100.0 AS organic_value,
       CASE WHEN m0 <> 0 THEN round_even((m1 - m0) / m0 * 100.0 * 100.0, 0) / 100.0 END AS lift_pct,
       round_even(t_statistic * 10000.0, 0) / 10000.0 AS statistic, round_even(p * 10000.0, 0) / 10000.0 AS p_value,
       COALESCE(p < 0.05, false) AS significant
FROM welch
UNION ALL
SELECT 'Chi-square (purchase frequency)', 'Txns per Customer',
       round_even(fe * 100.0, 0) / 100.0, round_even(fo * 100.0, 0) / 100.0,
       CASE WHEN fo <> 0 THEN round_even((fe - fo) / fo * 100.0 * 100.0, 0) / 100.0 END,
       round_even(statistic * 10000.0, 0) / 10000.0, round_even(p * 10000.0, 0) / 10000.0,
       COALESCE(p < 0.05, false)
FROM chi, arm
