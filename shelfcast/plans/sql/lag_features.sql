-- Weekly lags of units sold on every gap-filled panel row.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM panel),
grid AS (SELECT e.retailer_id, e.object_id, s.date, p.* EXCLUDE (retailer_id, object_id, date)
         FROM ent e CROSS JOIN spine s
         LEFT JOIN panel p ON p.retailer_id = e.retailer_id AND p.object_id = e.object_id AND p.date = s.date)
SELECT retailer_id, object_id, date, units_sold,
  lag(units_sold, 1) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_1,
  lag(units_sold, 2) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_2,
  lag(units_sold, 4) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_4,
  lag(units_sold, 8) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_8,
  lag(units_sold, 12) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_12,
  lag(units_sold, 26) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_26,
  lag(units_sold, 52) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_52
FROM grid
