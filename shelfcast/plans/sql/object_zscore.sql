-- Units sold standardized per object over all retailers and weeks.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM panel),
grid AS (SELECT e.retailer_id, e.object_id, s.date, p.* EXCLUDE (retailer_id, object_id, date)
         FROM ent e CROSS JOIN spine s
         LEFT JOIN panel p ON p.retailer_id = e.retailer_id AND p.object_id = e.object_id AND p.date = s.date),
s AS (SELECT object_id, avg(units_sold) AS m, coalesce(stddev_samp(units_sold), 1) AS s FROM grid GROUP BY object_id)
SELECT g.retailer_id, g.object_id, g.date, (g.units_sold - s.m) / (s.s + 1e-6) AS object_zscore
FROM grid g JOIN s USING (object_id)
