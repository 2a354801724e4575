-- Units sold counted in 80 equal-width bins between the minimum and maximum.
WITH v AS (SELECT units_sold AS y FROM object_weeks WHERE units_sold IS NOT NULL AND (isfinite(units_sold) OR isinf(units_sold))),
b AS (SELECT min(y) AS lo, max(y) AS hi, (max(y) - min(y)) / 80 AS width FROM v),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 81)),
e AS (SELECT bin, lo + (bin - 1) * width AS lower, lo + bin * width AS upper, width, hi FROM bins, b WHERE lo IS NOT NULL)
SELECT bin, lower, upper,
  (SELECT count(*) FROM v WHERE CASE WHEN e.width = 0 THEN e.bin = 1
                                     WHEN e.bin = 80 THEN v.y >= e.lower
                                     ELSE v.y >= e.lower AND v.y < e.upper END) AS count
FROM e
