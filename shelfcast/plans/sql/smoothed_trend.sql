-- Retailer totals per date with an eight-date trailing mean.
WITH t AS (SELECT retailer_id, date, coalesce(sum(units_sold), 0) AS total FROM (SELECT DISTINCT * FROM object_weeks) GROUP BY 1, 2)
SELECT retailer_id, date, total, avg(total) OVER (PARTITION BY retailer_id ORDER BY date ROWS BETWEEN 7 PRECEDING AND CURRENT ROW) AS smoothed FROM t
