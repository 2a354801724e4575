-- Gap-filled panel weeks with closing inventory below the week's units sold and units below
-- the mean of the previous four weeks.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM panel),
grid AS (SELECT e.retailer_id, e.object_id, s.date, p.units_sold, p.inventory
         FROM ent e CROSS JOIN spine s
         LEFT JOIN panel p ON p.retailer_id = e.retailer_id AND p.object_id = e.object_id AND p.date = s.date),
r AS (SELECT *, avg(units_sold) OVER (PARTITION BY retailer_id, object_id ORDER BY date
                                      ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS recent_mean FROM grid)
SELECT retailer_id, object_id, date, units_sold, inventory, recent_mean, recent_mean - units_sold AS shortfall
FROM r WHERE inventory < units_sold AND units_sold < recent_mean
