-- Per POS file: lines, re-delivered lines, invalid days, missing UPCs and late lines.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY FILENAME, ROWNUMBER) AS rn FROM pos_lines) WHERE rn = 1),
d AS (SELECT *, CASE WHEN CAST(TRANSACTIONDATE AS VARCHAR) SIMILAR TO '[0-9]{8}' THEN try_strptime(CAST(TRANSACTIONDATE AS VARCHAR), '%Y%m%d')::DATE END AS day FROM l),
a AS (SELECT FILENAME, count(*) AS lines, count(DISTINCT ROWNUMBER) AS distinct_lines FROM pos_lines GROUP BY 1),
f AS (SELECT *, CASE WHEN CAST(FILEDATE AS VARCHAR) SIMILAR TO '[0-9]{8}' THEN try_strptime(CAST(FILEDATE AS VARCHAR), '%Y%m%d')::DATE END AS file_day FROM d),
b AS (SELECT FILENAME, count(*) FILTER (WHERE day IS NULL) AS invalid_dates, count(*) FILTER (WHERE UPCNUMBER IS NULL) AS null_upc,
             count(*) FILTER (WHERE day IS NOT NULL AND file_day - day > 1) AS late_lines,
             CAST(max(CASE WHEN day IS NOT NULL THEN file_day - day END) AS INTEGER) AS max_delay_days FROM f GROUP BY 1)
SELECT a.FILENAME, lines, distinct_lines, lines - distinct_lines AS redelivered, invalid_dates, null_upc, late_lines, max_delay_days
FROM a JOIN b USING (FILENAME)
