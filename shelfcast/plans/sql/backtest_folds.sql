-- Four rolling-origin folds over the distinct panel dates: 13-week horizon, 52-week minimum history.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
d AS (SELECT date, row_number() OVER (ORDER BY date) AS i FROM (SELECT DISTINCT date FROM panel)),
n AS (SELECT count(*) AS n FROM d),
f AS (SELECT CAST(range AS INTEGER) AS fold FROM range(1, 5)),
k AS (SELECT fold, 52 + fold * CAST(floor((n - 13 - 52) / 4) AS INTEGER) AS k FROM f, n)
SELECT fold, d1.date AS train_end, d2.date AS test_start, d3.date AS test_end, CAST(k AS INTEGER) AS n_train_dates
FROM k JOIN d d1 ON d1.i = k.k LEFT JOIN d d2 ON d2.i = k.k + 1 LEFT JOIN d d3 ON d3.i = k.k + 13
