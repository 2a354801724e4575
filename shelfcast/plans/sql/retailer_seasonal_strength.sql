-- Peak and trough ISO weeks per retailer and the spread of weekly means.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
w AS (SELECT retailer_id, CAST(weekofyear(date) AS INTEGER) AS week, avg(units_sold) AS wm FROM panel GROUP BY 1, 2 HAVING avg(units_sold) IS NOT NULL),
o AS (SELECT retailer_id, avg(units_sold) AS mean FROM panel GROUP BY 1),
s AS (SELECT retailer_id, arg_min(week, (-wm, week)) AS peak_week, arg_min(week, (wm, week)) AS trough_week, max(wm) - min(wm) AS spread FROM w GROUP BY 1)
SELECT s.retailer_id, peak_week, trough_week, CASE WHEN o.mean <> 0 THEN spread / o.mean END AS strength FROM s JOIN o USING (retailer_id)
