-- Retailers ranked per stored model by MAE.
WITH f AS (SELECT DISTINCT forecast_id, model_name, origin_date, date, retailer_id, object_id,
              CASE WHEN (NOT isfinite(prediction) AND NOT isinf(prediction)) THEN NULL ELSE prediction END AS prediction, created_at FROM object_forecasts),
w AS (SELECT DISTINCT * FROM object_weeks),
m AS (SELECT f.*, w.units_sold AS actual, w.category FROM f JOIN w USING (retailer_id, object_id, date)),
v AS (SELECT *, CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN actual END AS a,
                CASE WHEN actual IS NOT NULL AND prediction IS NOT NULL THEN prediction END AS p FROM m),
s AS (SELECT model_name, retailer_id, avg(abs(a - p)) AS MAE, count(a) AS n_pairs FROM v GROUP BY 1, 2)
SELECT model_name, retailer_id, MAE, n_pairs,
       CAST(row_number() OVER (PARTITION BY model_name ORDER BY MAE NULLS LAST, retailer_id) AS INTEGER) AS rank FROM s
