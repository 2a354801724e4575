-- Total units sold per retailer and date.
SELECT retailer_id, date, coalesce(sum(units_sold), 0) AS units_sold FROM (SELECT DISTINCT * FROM object_weeks) GROUP BY 1, 2
