-- Every Monday between the category feed's earliest and latest date.
WITH b AS (SELECT min(DATE) AS lo, max(DATE) AS hi FROM store_category_days)
SELECT CAST(d AS DATE) AS week FROM b, generate_series(lo, hi, INTERVAL 1 DAY) g(d) WHERE isodow(CAST(d AS DATE)) = 1
