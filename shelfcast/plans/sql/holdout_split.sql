-- Train and test parts of the panel; the test part is the 12 latest distinct dates.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
t AS (SELECT DISTINCT date FROM panel ORDER BY date DESC LIMIT 12),
l AS (SELECT *, CASE WHEN date IN (SELECT date FROM t) THEN 'test' ELSE 'train' END AS split FROM panel)
SELECT split, count(*) AS n_rows, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT (retailer_id, object_id)) AS n_series
FROM l GROUP BY split
