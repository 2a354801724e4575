-- Sundays between each series' first and last date, minus one.
WITH s AS (SELECT retailer_id, object_id, min(date) AS first_date, max(date) AS last_date
           FROM object_weeks WHERE date IS NOT NULL GROUP BY 1, 2)
SELECT retailer_id, object_id, first_date, last_date,
  CAST((SELECT count(*) FROM generate_series(first_date, last_date, INTERVAL 1 DAY) g(d) WHERE isodow(CAST(d AS DATE)) = 7) - 1 AS INTEGER) AS periods
FROM s
