-- Four baselines scored on the 12 latest panel weeks per product category.
WITH RECURSIVE panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
test_dates AS (SELECT DISTINCT date FROM panel ORDER BY date DESC LIMIT 12),
origin AS (SELECT max(date) AS c FROM panel WHERE date < (SELECT min(date) FROM test_dates)),
hist AS (SELECT retailer_id AS k1, object_id AS k2, date, units_sold AS y FROM panel WHERE date <= (SELECT c FROM origin)),
v AS (
  SELECT k1, k2, date, y,
         row_number() OVER (PARTITION BY k1, k2 ORDER BY date DESC) AS r,
         count(*) OVER (PARTITION BY k1, k2) AS n
  FROM hist WHERE y IS NOT NULL
),
ses_rec AS (
  SELECT k1, k2, r, y AS level FROM v WHERE r = n
  UNION ALL
  SELECT v.k1, v.k2, v.r, 0.3 * v.y + 0.7 * s.level
  FROM ses_rec s JOIN v ON v.k1 IS NOT DISTINCT FROM s.k1 AND v.k2 IS NOT DISTINCT FROM s.k2 AND v.r = s.r - 1
),
fit AS (
  SELECT k1, k2, max(n) AS n, max(CASE WHEN r = 1 THEN y END) AS naive,
         avg(CASE WHEN r <= 4 THEN y END) AS moving_average
  FROM v GROUP BY k1, k2
),
steps AS (SELECT CAST(range AS INTEGER) AS h FROM range(1, 12 + 1)),
fc AS (
  SELECT f.k1, f.k2, s.h AS step, 'naive' AS model_name, f.naive AS prediction FROM fit f, steps s
  UNION ALL
  SELECT f.k1, f.k2, s.h, 'seasonal_naive', coalesce(v.y, f.naive)
  FROM fit f CROSS JOIN steps s
  LEFT JOIN v ON v.k1 IS NOT DISTINCT FROM f.k1 AND v.k2 IS NOT DISTINCT FROM f.k2 AND v.r = 52 - ((s.h - 1) % 52)
  UNION ALL
  SELECT f.k1, f.k2, s.h, 'moving_average', f.moving_average FROM fit f, steps s
  UNION ALL
  SELECT f.k1, f.k2, s.h, 'ses', e.level
  FROM fit f CROSS JOIN steps s
  JOIN ses_rec e ON e.k1 IS NOT DISTINCT FROM f.k1 AND e.k2 IS NOT DISTINCT FROM f.k2 AND e.r = 1
)
, pairs AS (
  SELECT fc.model_name, t.retailer_id, t.category, t.units_sold AS a0, fc.prediction AS p0
  FROM fc, origin JOIN panel t ON t.retailer_id = fc.k1 AND t.object_id = fc.k2 AND t.date = CAST(origin.c + 7 * fc.step AS DATE)
  WHERE t.date IN (SELECT date FROM test_dates)),
valid AS (SELECT *, CASE WHEN a0 IS NOT NULL AND p0 IS NOT NULL AND (isfinite(a0) OR isinf(a0)) AND (isfinite(p0) OR isinf(p0)) THEN a0 END AS a, CASE WHEN a0 IS NOT NULL AND p0 IS NOT NULL AND (isfinite(a0) OR isinf(a0)) AND (isfinite(p0) OR isinf(p0)) THEN p0 END AS p FROM pairs)
SELECT model_name, category, avg(abs(a - p)) AS MAE, sqrt(avg((a - p) * (a - p))) AS RMSE,
  100 * avg(CASE WHEN abs(a) > 1e-6 THEN abs(a - p) / abs(a) END) AS MAPE,
  100 * avg(abs(a - p) / ((abs(a) + abs(p)) / 2 + 1e-6)) AS sMAPE,
  100 * coalesce(sum(abs(a - p)), 0) / (coalesce(sum(abs(a)), 0) + 1e-6) AS WAPE,
  avg(p - a) AS Bias FROM valid WHERE category IS NOT NULL GROUP BY model_name, category
