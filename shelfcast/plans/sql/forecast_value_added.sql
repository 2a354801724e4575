-- Mean absolute error of stored forecasts against that of the baselines from the same origin.
WITH p AS (SELECT DISTINCT retailer_id, object_id, date, units_sold FROM (SELECT DISTINCT * FROM object_weeks) WHERE isodow(date) = 1),
f AS (SELECT DISTINCT * FROM object_forecasts WHERE date > origin_date AND (date - origin_date) % 7 = 0),
h AS (SELECT o.retailer_id, o.object_id, o.origin_date, list(p.units_sold ORDER BY p.date DESC) AS ys
      FROM (SELECT DISTINCT retailer_id, object_id, origin_date FROM f) o
      JOIN p ON p.retailer_id = o.retailer_id AND p.object_id = o.object_id AND p.date <= o.origin_date
      WHERE p.units_sold IS NOT NULL GROUP BY ALL),
b AS (
  SELECT *, ys[1] AS naive, coalesce(ys[52 - (step - 1) % 52], ys[1]) AS seasonal_naive, list_avg(ys[1:4]) AS moving_average,
         list_reduce(list_reverse(ys), lambda level, y: 0.3 * y + 0.7 * level) AS ses
  FROM (SELECT f.model_name, p.units_sold AS a, f.prediction AS p, CAST((f.date - f.origin_date) // 7 AS INTEGER) AS step, h.ys
        FROM f JOIN p USING (retailer_id, object_id, date) JOIN h USING (retailer_id, object_id, origin_date))),
l AS (UNPIVOT (SELECT model_name, a, p, naive, seasonal_naive, moving_average, ses FROM b)
      ON naive, seasonal_naive, moving_average, ses INTO NAME baseline VALUE b)
SELECT model_name, baseline, count(*) AS n_pairs, avg(abs(a - p)) AS model_mae, avg(abs(a - b)) AS baseline_mae,
  CASE WHEN avg(abs(a - b)) <> 0 THEN 1 - avg(abs(a - p)) / avg(abs(a - b)) END AS value_added
FROM l WHERE a IS NOT NULL AND (isfinite(p) OR isinf(p)) AND b IS NOT NULL GROUP BY model_name, baseline
