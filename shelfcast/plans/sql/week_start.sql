-- Monday- and Sunday-anchored week starts of each store-item day.
SELECT DISTINCT DATE AS date, CAST(DATE - CAST(isodow(DATE) - 1 AS INTEGER) AS DATE) AS week_monday,
       CAST(DATE - CAST(isodow(DATE) % 7 AS INTEGER) AS DATE) AS week_sunday
FROM store_item_days WHERE DATE IS NOT NULL
