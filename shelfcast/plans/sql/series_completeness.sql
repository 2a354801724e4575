-- Completeness of each panel series.
WITH r AS (SELECT DISTINCT * FROM object_weeks),
p AS (SELECT * FROM r WHERE isodow(date) = 1),
s AS (SELECT retailer_id, object_id, min(date) AS first_date, max(date) AS last_date,
             count(DISTINCT date) AS weeks_present,
             count(DISTINCT CASE WHEN units_sold IS NULL THEN date END) AS null_weeks
      FROM p GROUP BY 1, 2),
o AS (SELECT retailer_id, object_id, count(*) AS off_grid_rows FROM r WHERE isodow(date) <> 1 GROUP BY 1, 2)
SELECT s.retailer_id, s.object_id, first_date, last_date, weeks_present,
       CAST((last_date - first_date) / 7 + 1 AS BIGINT) AS weeks_expected,
       CAST((last_date - first_date) / 7 + 1 AS BIGINT) - weeks_present AS missing_weeks,
       null_weeks, coalesce(off_grid_rows, 0) AS off_grid_rows
FROM s LEFT JOIN o ON o.retailer_id = s.retailer_id AND o.object_id = s.object_id
