-- All panel series collapsed to one weekly total.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1)
SELECT date, coalesce(sum(units_sold), 0) AS units_sold, coalesce(sum(revenue), 0) AS revenue FROM panel GROUP BY date
