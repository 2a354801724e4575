-- Series ranked by coefficient of variation of weekly units.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
f AS (SELECT retailer_id, object_id, avg(units_sold) AS mean, stddev_samp(units_sold) AS std FROM panel GROUP BY 1, 2 HAVING count(units_sold) >= 2),
c AS (SELECT *, CASE WHEN mean <> 0 THEN std / mean END AS cv FROM f)
SELECT retailer_id, object_id, mean, std, cv, CAST(row_number() OVER (ORDER BY cv DESC NULLS LAST, retailer_id, object_id) AS INTEGER) AS rank FROM c
