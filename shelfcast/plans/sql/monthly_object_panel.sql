-- Monthly units per series for every month of the table, with the units of 1, 2, 3, 6 and 12 months before.
WITH p AS (SELECT DISTINCT * FROM object_weeks),
span AS (SELECT date_trunc('month', min(date)) AS lo, date_trunc('month', max(date)) AS hi FROM p),
months AS (SELECT CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS DATE) AS month FROM span),
u AS (SELECT retailer_id, object_id, CAST(date_trunc('month', date) AS DATE) AS month, sum(units_sold) AS units_sold
      FROM p GROUP BY ALL),
g AS (SELECT s.retailer_id, s.object_id, m.month, u.units_sold
      FROM (SELECT DISTINCT retailer_id, object_id FROM p) s CROSS JOIN months m
      LEFT JOIN u ON u.retailer_id IS NOT DISTINCT FROM s.retailer_id AND u.object_id IS NOT DISTINCT FROM s.object_id AND u.month = m.month)
SELECT a.*, l1.units_sold AS lag_1, l2.units_sold AS lag_2, l3.units_sold AS lag_3, l6.units_sold AS lag_6, l12.units_sold AS lag_12
FROM g a
LEFT JOIN g l1 ON l1.retailer_id IS NOT DISTINCT FROM a.retailer_id AND l1.object_id IS NOT DISTINCT FROM a.object_id AND l1.month = a.month - INTERVAL 1 MONTH
LEFT JOIN g l2 ON l2.retailer_id IS NOT DISTINCT FROM a.retailer_id AND l2.object_id IS NOT DISTINCT FROM a.object_id AND l2.month = a.month - INTERVAL 2 MONTH
LEFT JOIN g l3 ON l3.retailer_id IS NOT DISTINCT FROM a.retailer_id AND l3.object_id IS NOT DISTINCT FROM a.object_id AND l3.month = a.month - INTERVAL 3 MONTH
LEFT JOIN g l6 ON l6.retailer_id IS NOT DISTINCT FROM a.retailer_id AND l6.object_id IS NOT DISTINCT FROM a.object_id AND l6.month = a.month - INTERVAL 6 MONTH
LEFT JOIN g l12 ON l12.retailer_id IS NOT DISTINCT FROM a.retailer_id AND l12.object_id IS NOT DISTINCT FROM a.object_id AND l12.month = a.month - INTERVAL 12 MONTH
