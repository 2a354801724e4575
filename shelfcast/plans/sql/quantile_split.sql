-- The 0.8 quantile of panel row dates in days since 1970-01-01 and the rows on each side.
WITH panel AS (SELECT DISTINCT * FROM object_weeks WHERE isodow(date) = 1),
q AS (SELECT quantile_cont(CAST(date - DATE '1970-01-01' AS DOUBLE), 0.8) AS cutoff_day FROM panel)
SELECT cutoff_day,
       count(*) FILTER (WHERE CAST(date - DATE '1970-01-01' AS DOUBLE) <= cutoff_day) AS train_rows,
       count(*) FILTER (WHERE CAST(date - DATE '1970-01-01' AS DOUBLE) > cutoff_day) AS test_rows
FROM panel, q GROUP BY cutoff_day
