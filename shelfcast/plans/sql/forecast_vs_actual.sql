-- Mean actual and mean forecast per model, retailer and week.
WITH f AS (SELECT DISTINCT forecast_id, model_name, origin_date, date, retailer_id, object_id,
              CASE WHEN (NOT isfinite(prediction) AND NOT isinf(prediction)) THEN NULL ELSE prediction END AS prediction, created_at FROM object_forecasts),
w AS (SELECT DISTINCT * FROM object_weeks),
m AS (SELECT f.*, w.units_sold AS actual, w.category FROM f JOIN w USING (retailer_id, object_id, date)),
v AS (SELECT *, CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual END AS a,
                CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN prediction END AS p FROM m)
SELECT model_name, retailer_id, date, avg(actual) AS mean_actual, avg(prediction) AS mean_prediction
FROM m GROUP BY model_name, retailer_id, date
