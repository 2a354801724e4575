-- Mean weekly units in promotion weeks against other weeks per panel series.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
s AS (SELECT retailer_id, object_id,
             count(*) FILTER (WHERE promo_flag = 1) AS promo_weeks, count(*) FILTER (WHERE promo_flag <> 1) AS base_weeks,
             avg(units_sold) FILTER (WHERE promo_flag = 1) AS promo_mean, avg(units_sold) FILTER (WHERE promo_flag <> 1) AS base_mean
      FROM panel WHERE units_sold IS NOT NULL GROUP BY 1, 2)
SELECT *, CASE WHEN base_mean <> 0 THEN promo_mean / base_mean - 1 END AS lift FROM s
