-- Daily sales of the three feeds without repeats, incomplete rows and contradictions.
WITH pos AS (SELECT DISTINCT ON (FILENAME, ROWNUMBER) * FROM pos_lines),
p AS (SELECT 'SF' AS retailer,
        CASE WHEN regexp_full_match(CAST(TRANSACTIONDATE AS VARCHAR), '[0-9]{8}')
             THEN CAST(try_strptime(CAST(TRANSACTIONDATE AS VARCHAR), '%Y%m%d') AS DATE) END AS date,
        CAST(STORENUMBER AS VARCHAR) AS store, CAST(UPCNUMBER AS VARCHAR) AS product, CAST(NULL AS VARCHAR) AS category,
        ITEMQUANTITY AS q, TOTALNETPRICEAMOUNT AS s FROM pos),
o AS (SELECT DISTINCT 'DG' AS retailer, DATE AS date, CAST(STORE AS VARCHAR) AS store, UPC AS product, CAST(NULL AS VARCHAR) AS category,
        QTY_SOLD AS q, CAST(NET_SALES AS DECIMAL(38, 5)) AS s FROM store_item_days WHERE trim(UPC) <> ''
      UNION ALL
      SELECT DISTINCT 'WG', DATE, CAST(STORE AS VARCHAR), CAST(NULL AS VARCHAR), upper(trim(CATEGORY, ' ')), CAT_QTY_SOLD, CAT_NET_SALES
      FROM store_category_days WHERE trim(CATEGORY) <> ''),
g AS (SELECT * FROM o WHERE date IS NOT NULL AND store IS NOT NULL AND q IS NOT NULL AND s IS NOT NULL
      QUALIFY count(*) OVER (PARTITION BY retailer, date, store, product, category) = 1
      UNION ALL
      SELECT * FROM p WHERE date IS NOT NULL AND store IS NOT NULL AND product IS NOT NULL AND q IS NOT NULL AND s IS NOT NULL)
SELECT retailer, date, store, product, category, CAST(sum(q) AS DOUBLE) AS qty_sold, CAST(sum(s) AS DOUBLE) AS net_sales
FROM g GROUP BY ALL
