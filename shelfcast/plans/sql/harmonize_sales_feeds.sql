-- One unified row per row of the three feeds.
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
  FROM store_category_days)
SELECT * FROM u
