-- Series ranked by the slope of weekly units.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1), s AS (SELECT min(date) AS lo FROM panel),
f AS (SELECT retailer_id, object_id, count(units_sold) AS n, regr_slope(units_sold, (date - lo) / 7.0) AS slope
      FROM panel, s WHERE units_sold IS NOT NULL GROUP BY 1, 2 HAVING count(units_sold) >= 2)
SELECT retailer_id, object_id, n, slope,
  CAST(row_number() OVER (ORDER BY slope DESC NULLS LAST, retailer_id, object_id) AS INTEGER) AS rank_up,
  CAST(row_number() OVER (ORDER BY slope ASC NULLS LAST, retailer_id, object_id) AS INTEGER) AS rank_down FROM f
