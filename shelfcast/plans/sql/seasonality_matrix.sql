-- Mean units sold by calendar year and ISO week.
SELECT CAST(year(date) AS INTEGER) AS year, CAST(weekofyear(date) AS INTEGER) AS week, avg(units_sold) AS avg_units
FROM (SELECT DISTINCT * FROM object_weeks) GROUP BY 1, 2
