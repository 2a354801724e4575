-- Panel weeks more than three standard deviations from the object's mean.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
s AS (SELECT object_id, avg(units_sold) AS m, coalesce(stddev_samp(units_sold), 1) AS s FROM panel GROUP BY 1),
z AS (SELECT retailer_id, object_id, date, units_sold, (units_sold - m) / (s + 1e-6) AS z FROM panel JOIN s USING (object_id) WHERE units_sold IS NOT NULL)
SELECT * FROM z WHERE abs(z) > 3
