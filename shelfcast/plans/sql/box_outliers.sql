-- Quartiles, 1.5-IQR fences and outlier counts of units sold per retailer.
WITH v AS (SELECT retailer_id, units_sold AS y FROM object_weeks WHERE retailer_id IS NOT NULL AND units_sold IS NOT NULL AND (isfinite(units_sold) OR isinf(units_sold))),
q AS (SELECT retailer_id, count(*) AS n, quantile_cont(y, 0.25) AS q1, quantile_cont(y, 0.5) AS median, quantile_cont(y, 0.75) AS q3 FROM v GROUP BY 1),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence FROM q)
SELECT f.retailer_id, n, q1, median, q3, lower_fence, upper_fence,
  (SELECT count(*) FROM v WHERE v.retailer_id = f.retailer_id AND (v.y < f.lower_fence OR v.y > f.upper_fence)) AS n_outliers
FROM f
