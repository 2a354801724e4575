-- Mean units sold by retailer and ISO week.
SELECT retailer_id, CAST(weekofyear(date) AS INTEGER) AS week, avg(units_sold) AS avg_units
FROM (SELECT DISTINCT * FROM object_weeks) GROUP BY 1, 2
