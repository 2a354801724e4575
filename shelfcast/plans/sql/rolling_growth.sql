-- Growth of earlier weeks' units sold over 4 and 8 weeks.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM panel),
grid AS (SELECT e.retailer_id, e.object_id, s.date, p.* EXCLUDE (retailer_id, object_id, date)
         FROM ent e CROSS JOIN spine s
         LEFT JOIN panel p ON p.retailer_id = e.retailer_id AND p.object_id = e.object_id AND p.date = s.date)
SELECT retailer_id, object_id, date,
  (lag(units_sold, 1) OVER (PARTITION BY retailer_id, object_id ORDER BY date) - lag(units_sold, 5) OVER (PARTITION BY retailer_id, object_id ORDER BY date)) / (abs(lag(units_sold, 5) OVER (PARTITION BY retailer_id, object_id ORDER BY date)) + 1e-6) AS rolling_growth_4,
  (lag(units_sold, 1) OVER (PARTITION BY retailer_id, object_id ORDER BY date) - lag(units_sold, 9) OVER (PARTITION BY retailer_id, object_id ORDER BY date)) / (abs(lag(units_sold, 9) OVER (PARTITION BY retailer_id, object_id ORDER BY date)) + 1e-6) AS rolling_growth_8
FROM grid
