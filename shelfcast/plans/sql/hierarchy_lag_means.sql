-- Mean previous-week units sold per date and category, and per date and brand.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM panel),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM panel),
grid AS (SELECT e.retailer_id, e.object_id, s.date, p.* EXCLUDE (retailer_id, object_id, date)
         FROM ent e CROSS JOIN spine s
         LEFT JOIN panel p ON p.retailer_id = e.retailer_id AND p.object_id = e.object_id AND p.date = s.date),
l AS (SELECT *, lag(units_sold, 1) OVER (PARTITION BY retailer_id, object_id ORDER BY date) AS lag_1 FROM grid),
c AS (SELECT date, category, avg(lag_1) AS v FROM l WHERE category IS NOT NULL GROUP BY 1, 2),
b AS (SELECT date, brand, avg(lag_1) AS v FROM l WHERE brand IS NOT NULL GROUP BY 1, 2)
SELECT l.retailer_id, l.object_id, l.date, c.v AS category_avg_lag1, b.v AS brand_avg_lag1
FROM l LEFT JOIN c ON c.date = l.date AND c.category = l.category
       LEFT JOIN b ON b.date = l.date AND b.brand = l.brand
