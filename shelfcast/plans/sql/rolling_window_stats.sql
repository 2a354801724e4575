-- Trailing statistics of earlier weeks' units sold for windows of 4, 8 and 12 weeks.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM panel),
grid AS (SELECT e.retailer_id, e.object_id, s.date, p.* EXCLUDE (retailer_id, object_id, date)
         FROM ent e CROSS JOIN spine s
         LEFT JOIN panel p ON p.retailer_id = e.retailer_id AND p.object_id = e.object_id AND p.date = s.date)
SELECT retailer_id, object_id, date,
  avg(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_mean_4,
  stddev_samp(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_std_4,
  max(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_max_4,
  min(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rolling_min_4,
  avg(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_mean_8,
  stddev_samp(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_std_8,
  max(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_max_8,
  min(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rolling_min_8,
  avg(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_mean_12,
  stddev_samp(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_std_12,
  max(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_max_12,
  min(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING) AS rolling_min_12
FROM grid
