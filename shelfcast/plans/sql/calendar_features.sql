-- Calendar fields of every distinct panel row.
WITH r AS (SELECT DISTINCT retailer_id, object_id, date FROM object_weeks WHERE date IS NOT NULL),
o AS (SELECT min(date) AS lo FROM object_weeks)
SELECT retailer_id, object_id, date, CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
  CAST(month(date) AS INTEGER) AS month, CAST(weekofyear(date) AS INTEGER) AS week, CAST(dayofyear(date) AS INTEGER) AS day_of_year,
  CAST(floor((date - o.lo) / 7) AS INTEGER) AS week_index,
  CASE WHEN quarter(date) = 4 THEN 1 ELSE 0 END AS is_q4,
  CASE WHEN month(date) IN (11, 12) THEN 1 ELSE 0 END AS is_holiday_season
FROM r, o
