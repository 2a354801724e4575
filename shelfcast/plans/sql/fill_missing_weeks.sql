-- Every object_weeks series on every Monday of the table's date range; repeats kept.
WITH bounds AS (SELECT min(date) AS lo, max(date) AS hi FROM object_weeks),
spine AS (SELECT CAST(unnest(generate_series(lo + CAST((8 - isodow(lo)) % 7 AS INTEGER), hi, INTERVAL 7 DAY)) AS DATE) AS date FROM bounds),
ent AS (SELECT DISTINCT retailer_id, object_id FROM object_weeks)
SELECT s.date, e.retailer_id, e.object_id, p.category, p.brand, p.region, p.channel, p.units_sold, p.revenue,
       p.margin, p.price, p.promo_flag, p.inventory
FROM ent e CROSS JOIN spine s
LEFT JOIN object_weeks p ON p.retailer_id IS NOT DISTINCT FROM e.retailer_id AND p.object_id IS NOT DISTINCT FROM e.object_id AND p.date = s.date
