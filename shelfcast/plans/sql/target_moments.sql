-- Mean, median, skewness and excess kurtosis of units sold.
WITH v AS (SELECT units_sold AS y FROM object_weeks WHERE units_sold IS NOT NULL AND (isfinite(units_sold) OR isinf(units_sold))),
s AS (SELECT count(*) AS n, avg(y) AS mean, median(y) AS median FROM v),
c AS (SELECT avg(power(y - mean, 2)) AS m2, avg(power(y - mean, 3)) AS m3, avg(power(y - mean, 4)) AS m4 FROM v, s)
SELECT n, mean, median,
  CASE WHEN n >= 3 AND m2 > 0 THEN (m3 / power(m2, 1.5)) * sqrt(n * (n - 1)) / (n - 2) END AS skew,
  CASE WHEN n >= 4 AND m2 > 0 THEN ((n + 1) * (m4 / (m2 * m2) - 3) + 6) * (n - 1) / ((n - 2) * (n - 3)) END AS kurtosis
FROM s, c
