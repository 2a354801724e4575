-- Weekly units, net sales and lines per store and UPC, each delivered line once.
WITH l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY FILENAME, ROWNUMBER) AS rn FROM pos_lines) WHERE rn = 1),
d AS (SELECT *, CASE WHEN CAST(TRANSACTIONDATE AS VARCHAR) SIMILAR TO '[0-9]{8}' THEN try_strptime(CAST(TRANSACTIONDATE AS VARCHAR), '%Y%m%d')::DATE END AS day FROM l)
SELECT STORENUMBER AS store, UPCNUMBER AS upc, CAST(day - CAST(isodow(day) - 1 AS INTEGER) AS DATE) AS week,
       CAST(sum(ITEMQUANTITY) AS DECIMAL(38, 0)) AS qty, CAST(sum(TOTALNETPRICEAMOUNT) AS DECIMAL(38, 5)) AS net_sales, count(*) AS lines
FROM d WHERE day IS NOT NULL GROUP BY 1, 2, 3
