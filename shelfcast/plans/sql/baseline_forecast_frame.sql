-- All four baselines for every panel series, 13 weeks after the latest panel date.
WITH RECURSIVE panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
hist AS (SELECT retailer_id AS k1, object_id AS k2, date, units_sold AS y FROM panel),
origin AS (SELECT max(date) AS c FROM panel),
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
SELECT model_name, k1 AS retailer_id, k2 AS object_id, step, CAST(origin.c + 7 * step AS DATE) AS date, prediction FROM fc, origin
