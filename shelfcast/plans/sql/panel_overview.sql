-- Size, date range and distinct retailers and objects of object_weeks.
SELECT count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT retailer_id) AS n_retailers, count(DISTINCT object_id) AS n_objects FROM object_weeks
