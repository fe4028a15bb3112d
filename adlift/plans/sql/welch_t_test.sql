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
), area AS (
  -- Simpson's rule over [0, |t|] with 2000 intervals of the Student t density.
  SELECT sum(CASE WHEN i = 0 OR i = 2000 THEN 1 WHEN i % 2 = 1 THEN 4 ELSE 2 END
             * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(df * pi())
             * pow(1 + (i * abs(t_statistic) / 2000.0) * (i * abs(t_statistic) / 2000.0) / df, -(df + 1) / 2)
             * abs(t_statistic) / 2000.0 / 3) AS half
  FROM st, range(0, 2001) r(i)
)
SELECT n1 AS n_exposed, n0 AS n_organic, m1 AS mean_exposed, m0 AS mean_organic, t_statistic, df,
       CASE WHEN t_statistic IS NOT NULL THEN 1 - 2 * half END AS p_value
FROM st, area
