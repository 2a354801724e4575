-- Four baselines on four expanding-window folds with 13-week test windows, scored per fold.
WITH RECURSIVE panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM panel)),
n AS (SELECT count(*) AS n FROM d),
folds AS (SELECT CAST(f.range AS INTEGER) AS fold, 52 + CAST(f.range AS INTEGER) * CAST(floor((n - 13 - 52) / 4) AS INTEGER) AS k FROM range(1, 5) f, n),
fd AS (SELECT fold, k, d.date AS train_end FROM folds JOIN d ON d.i = folds.k),
pd AS (SELECT panel.*, d.i FROM panel JOIN d USING (date)),
hist AS (SELECT pd.retailer_id AS k1, {'o': pd.object_id, 'f': fd.fold} AS k2, pd.date, pd.units_sold AS y
         FROM pd JOIN fd ON pd.i <= fd.k),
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
steps AS (SELECT CAST(range AS INTEGER) AS h FROM range(1, 13 + 1)),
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
,
test AS (SELECT pd.retailer_id AS k1, {'o': pd.object_id, 'f': fd.fold} AS k2, fd.fold, fd.train_end,
                CAST(pd.i - fd.k AS INTEGER) AS step, coalesce(pd.units_sold, 0) AS a0
         FROM pd JOIN fd ON pd.i > fd.k AND pd.i <= fd.k + 13),
valid AS (SELECT fc.model_name, test.fold, test.train_end,
                 CASE WHEN (isfinite(fc.prediction) OR isinf(fc.prediction)) THEN a0 END AS a,
                 CASE WHEN (isfinite(fc.prediction) OR isinf(fc.prediction)) THEN fc.prediction END AS p
          FROM fc JOIN test ON fc.k1 = test.k1 AND fc.k2 = test.k2 AND fc.step = test.step)
SELECT model_name, fold, train_end, count(p) AS n_test, avg(abs(a - p)) AS MAE, sqrt(avg((a - p) * (a - p))) AS RMSE,
  100 * avg(CASE WHEN abs(a) > 1e-6 THEN abs(a - p) / abs(a) END) AS MAPE,
  100 * avg(abs(a - p) / ((abs(a) + abs(p)) / 2 + 1e-6)) AS sMAPE,
  100 * coalesce(sum(abs(a - p)), 0) / (coalesce(sum(abs(a)), 0) + 1e-6) AS WAPE,
  avg(p - a) AS Bias
FROM valid GROUP BY model_name, fold, train_end
