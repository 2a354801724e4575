-- Gap-free weekly panel per retailer, store, product and category over the three feeds.
WITH u AS (
  SELECT DATE AS date, 'DG' AS retailer, CAST(CAST(STORE AS BIGINT) AS VARCHAR) AS store, UPC AS product, CAST(QTY_SOLD AS DOUBLE) AS qty_sold,
         CAST(NET_SALES AS DOUBLE) AS net_sales, CAST(NULL AS VARCHAR) AS category, DEPARTMENT_DESC AS department, CITY AS city, STATE AS state
  FROM store_item_days
  UNION ALL
  SELECT CASE WHEN CAST(TRANSACTIONDATE AS VARCHAR) SIMILAR TO '[0-9]{8}' THEN try_strptime(CAST(TRANSACTIONDATE AS VARCHAR), '%Y%m%d')::DATE END, 'SF', CAST(CAST(STORENUMBER AS BIGINT) AS VARCHAR), CAST(CAST(UPCNUMBER AS HUGEINT) AS VARCHAR), CAST(ITEMQUANTITY AS DOUBLE),
         CAST(TOTALNETPRICEAMOUNT AS DOUBLE), NULL, NULL, NULL, NULL
  FROM pos_lines
  UNION ALL
  SELECT DATE, 'WG', CAST(CAST(STORE AS BIGINT) AS VARCHAR), NULL, CAST(CAT_QTY_SOLD AS DOUBLE), CAST(CAT_NET_SALES AS DOUBLE), CATEGORY, NULL, NULL, NULL
  FROM store_category_days),
r AS (SELECT *, CAST(date - CAST((isodow(date) - 1) AS INTEGER) AS DATE) AS week FROM u WHERE date IS NOT NULL),
w AS (SELECT retailer, store, product, category, week, sum(qty_sold) AS qty_sold, sum(net_sales) AS net_sales FROM r GROUP BY ALL),
b AS (SELECT min(week) AS lo, max(week) AS hi FROM r),
s AS (SELECT DISTINCT retailer, store, product, category FROM w),
g AS (SELECT s.*, CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM s, b)
SELECT g.retailer, g.store, g.product, g.category, g.week, w.qty_sold, w.net_sales
FROM g LEFT JOIN w ON g.retailer IS NOT DISTINCT FROM w.retailer AND g.store IS NOT DISTINCT FROM w.store
  AND g.product IS NOT DISTINCT FROM w.product AND g.category IS NOT DISTINCT FROM w.category AND g.week = w.week
