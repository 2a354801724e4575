-- One unified row per row of the three feeds, with the feeds' other columns.
SELECT DATE AS date, 'DG' AS retailer, CAST(CAST(STORE AS BIGINT) AS VARCHAR) AS store, UPC AS product,
  CAST(QTY_SOLD AS DOUBLE) AS qty_sold, CAST(NET_SALES AS DOUBLE) AS net_sales, CAST(NULL AS VARCHAR) AS category,
  DEPARTMENT_DESC AS department, CITY AS city, STATE AS state,
  OPEN_CLOSED_CODE, SKU, P_SKU, DESCRIPTION, CLASS_NBR, CLASS_DESC, DEPARTMENT_NBR, TRANS_CT
FROM store_item_days
UNION ALL BY NAME
SELECT CASE WHEN CAST(TRANSACTIONDATE AS VARCHAR) SIMILAR TO '[0-9]{8}'
            THEN CAST(try_strptime(CAST(TRANSACTIONDATE AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
  'SF' AS retailer, CAST(CAST(STORENUMBER AS BIGINT) AS VARCHAR) AS store, CAST(CAST(UPCNUMBER AS HUGEINT) AS VARCHAR) AS product,
  CAST(ITEMQUANTITY AS DOUBLE) AS qty_sold, CAST(TOTALNETPRICEAMOUNT AS DOUBLE) AS net_sales,
  TRANSACTIONKEY, POSCARDNUMBER, ITEMNUMBER, ITEMTOTALSALESPRICEAMOUNT, FILENAME, FILEDATE, ROWNUMBER
FROM pos_lines
UNION ALL BY NAME
SELECT DATE AS date, 'WG' AS retailer, CAST(CAST(STORE AS BIGINT) AS VARCHAR) AS store,
  CAST(CAT_QTY_SOLD AS DOUBLE) AS qty_sold, CAST(CAT_NET_SALES AS DOUBLE) AS net_sales, CATEGORY AS category
FROM store_category_days
