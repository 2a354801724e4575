-- The next 13 weeks of each series by the baseline with the least mean absolute error in its backtest.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM panel)),
folds AS (SELECT range AS fold, 52 + range * (SELECT (count(*) - 65) // 4 FROM d) AS k FROM range(1, 5)),
s AS (SELECT retailer_id, object_id, date, units_sold AS y FROM panel),
h AS (SELECT retailer_id, object_id, fold, list(y ORDER BY date DESC) AS ys
      FROM s JOIN d USING (date) JOIN folds ON d.i <= folds.k WHERE y IS NOT NULL GROUP BY ALL),
b AS (
  SELECT *, ys[1] AS naive, coalesce(ys[52 - (step - 1) % 52], ys[1]) AS seasonal_naive, list_avg(ys[1:4]) AS moving_average,
         list_reduce(list_reverse(ys), lambda level, y: 0.3 * y + 0.7 * level) AS ses
  FROM (SELECT t.retailer_id, t.object_id, t.fold, t.a, CAST(t.step AS INTEGER) AS step, h.ys
        FROM (SELECT retailer_id, object_id, fold, coalesce(y, 0) AS a, d.i - folds.k AS step
              FROM s JOIN d USING (date) JOIN folds ON d.i > folds.k AND d.i <= folds.k + 13) t
        JOIN h ON h.fold = t.fold AND h.retailer_id = t.retailer_id AND h.object_id = t.object_id)),
l AS (UNPIVOT (SELECT retailer_id, object_id, a, naive, seasonal_naive, moving_average, ses FROM b)
      ON naive, seasonal_naive, moving_average, ses INTO NAME model_name VALUE p),
e AS (SELECT retailer_id, object_id, model_name, round(avg(abs(a - p)), 6) AS MAE FROM l GROUP BY ALL),
now AS (
  SELECT *, ys[1] AS naive, coalesce(ys[52 - (step - 1) % 52], ys[1]) AS seasonal_naive, list_avg(ys[1:4]) AS moving_average,
         list_reduce(list_reverse(ys), lambda level, y: 0.3 * y + 0.7 * level) AS ses
  FROM (SELECT retailer_id, object_id, list(y ORDER BY date DESC) AS ys FROM s WHERE y IS NOT NULL GROUP BY ALL),
       (SELECT CAST(range AS INTEGER) AS step FROM range(1, 14))),
f AS (UNPIVOT (SELECT retailer_id, object_id, step, naive, seasonal_naive, moving_average, ses FROM now)
      ON naive, seasonal_naive, moving_average, ses INTO NAME model_name VALUE prediction)
SELECT retailer_id, object_id, step, (SELECT max(date) FROM panel) + 7 * step AS date, model_name, MAE, prediction
FROM f LEFT JOIN e USING (retailer_id, object_id, model_name)
QUALIFY row_number() OVER (PARTITION BY retailer_id, object_id, step ORDER BY MAE NULLS LAST, model_name) = 1
