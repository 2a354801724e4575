-- Weekly units per retailer as a centred yearly mean, a yearly season and the rest.
WITH p AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
span AS (SELECT min(date) AS lo, max(date) AS hi FROM p),
weeks AS (SELECT CAST(range AS INTEGER) AS t, lo + 7 * CAST(range AS INTEGER) AS date FROM span, range(0, (SELECT (hi - lo) // 7 + 1 FROM span))),
g AS (SELECT r.retailer_id, w.t, w.date, coalesce(sum(p.units_sold), 0) AS total
      FROM (SELECT DISTINCT retailer_id FROM p) r CROSS JOIN weeks w
      LEFT JOIN p ON p.retailer_id = r.retailer_id AND p.date = w.date GROUP BY ALL),
m AS (SELECT a.retailer_id, a.t, sum(b.total * CASE WHEN abs(b.t - a.t) = 26 THEN 0.5 ELSE 1 END) / 52 AS trend
      FROM g a JOIN g b ON a.retailer_id = b.retailer_id AND abs(b.t - a.t) <= 26
      GROUP BY ALL HAVING count(*) = 53),
d AS (SELECT retailer_id, t % 52 AS j, avg(total - trend) AS d FROM g JOIN m USING (retailer_id, t) GROUP BY ALL),
s AS (SELECT retailer_id, j, d - avg(d) OVER (PARTITION BY retailer_id) AS seasonal FROM d)
SELECT g.retailer_id, g.date, g.total, m.trend, s.seasonal, g.total - m.trend - s.seasonal AS residual
FROM g LEFT JOIN m USING (retailer_id, t) JOIN s ON s.retailer_id = g.retailer_id AND s.j = g.t % 52
