-- Each object's share of its retailer's units sold in the same week.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM panel),
grid AS (SELECT e.retailer_id, e.object_id, s.date, p.* EXCLUDE (retailer_id, object_id, date)
         FROM ent e CROSS JOIN spine s
         LEFT JOIN panel p ON p.retailer_id = e.retailer_id AND p.object_id = e.object_id AND p.date = s.date),
t AS (SELECT date, retailer_id, coalesce(sum(units_sold), 0) AS total FROM grid GROUP BY date, retailer_id)
SELECT g.retailer_id, g.object_id, g.date, g.units_sold / (t.total + 1e-6) AS object_share_of_retailer
FROM grid g JOIN t ON t.date = g.date AND t.retailer_id = g.retailer_id
