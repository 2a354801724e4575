-- Retailers ranked by the slope of weekly total units.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1), s AS (SELECT min(date) AS lo FROM panel),
t AS (SELECT retailer_id, date, coalesce(sum(units_sold), 0) AS total FROM panel GROUP BY 1, 2),
f AS (SELECT retailer_id, count(*) AS n_weeks, regr_slope(total, (date - lo) / 7.0) AS slope FROM t, s GROUP BY 1)
SELECT retailer_id, n_weeks, slope, CAST(row_number() OVER (ORDER BY slope DESC NULLS LAST, retailer_id) AS INTEGER) AS rank FROM f
