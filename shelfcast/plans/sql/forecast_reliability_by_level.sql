-- Four baselines backtested on the weekly totals of retailers, objects, categories and regions.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM panel)),
folds AS (SELECT range AS fold, 52 + range * (SELECT (count(*) - 65) // 4 FROM d) AS k FROM range(1, 5)),
s AS (SELECT level, segment, date, coalesce(sum(units_sold), 0) AS y FROM (
  SELECT 'retailer' AS level, retailer_id AS segment, date, units_sold FROM panel
  UNION ALL   SELECT 'object' AS level, object_id AS segment, date, units_sold FROM panel
  UNION ALL   SELECT 'category' AS level, category AS segment, date, units_sold FROM panel
  UNION ALL   SELECT 'region' AS level, region AS segment, date, units_sold FROM panel)
  WHERE segment IS NOT NULL GROUP BY ALL),
h AS (SELECT level, segment, fold, list(y ORDER BY date DESC) AS ys
      FROM s JOIN d USING (date) JOIN folds ON d.i <= folds.k WHERE y IS NOT NULL GROUP BY ALL),
b AS (
  SELECT *, ys[1] AS naive, coalesce(ys[52 - (step - 1) % 52], ys[1]) AS seasonal_naive, list_avg(ys[1:4]) AS moving_average,
         list_reduce(list_reverse(ys), lambda level, y: 0.3 * y + 0.7 * level) AS ses
  FROM (SELECT t.level, t.segment, t.fold, t.a, CAST(t.step AS INTEGER) AS step, h.ys
        FROM (SELECT level, segment, fold, coalesce(y, 0) AS a, d.i - folds.k AS step
              FROM s JOIN d USING (date) JOIN folds ON d.i > folds.k AND d.i <= folds.k + 13) t
        JOIN h ON h.fold = t.fold AND h.level = t.level AND h.segment = t.segment)),
l AS (UNPIVOT (SELECT level, segment, a, naive, seasonal_naive, moving_average, ses FROM b)
      ON naive, seasonal_naive, moving_average, ses INTO NAME model_name VALUE p)
SELECT level, segment, model_name, count(*) AS n_pairs, avg(abs(a - p)) AS MAE,
  100 * sum(abs(a - p)) / (sum(abs(a)) + 1e-6) AS WAPE, avg(p - a) AS Bias
FROM l GROUP BY level, segment, model_name
