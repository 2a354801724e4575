-- Each stored forecast's range by the ratios of sales to forecasts that were known at its origin.
WITH a AS (SELECT DISTINCT * FROM object_weeks),
f AS (SELECT o.* REPLACE (CASE WHEN isfinite(prediction) THEN prediction END AS prediction), o.date - o.origin_date AS ahead,
        CASE WHEN isfinite(a.units_sold) THEN a.units_sold END AS actual
      FROM (SELECT DISTINCT * FROM object_forecasts) o LEFT JOIN a USING (retailer_id, object_id, date)),
q AS (SELECT p.model_name, p.ahead, p.origin_date, quantile_cont(r.actual / r.prediction, [0.1, 0.9]) AS q
      FROM (SELECT DISTINCT model_name, ahead, origin_date FROM f) p
      JOIN f r ON r.model_name = p.model_name AND r.ahead = p.ahead AND r.date <= p.origin_date
      WHERE r.prediction > 0 AND r.actual IS NOT NULL GROUP BY ALL)
SELECT forecast_id, model_name, retailer_id, object_id, date, prediction, prediction * q[1] AS lower,
  prediction * q[2] AS upper, CAST(actual BETWEEN prediction * q[1] AND prediction * q[2] AS INTEGER) AS covered
FROM f LEFT JOIN q USING (model_name, ahead, origin_date)
