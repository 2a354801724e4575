-- Repeated, conflicting, undated and incomplete rows of the three raw feeds.
SELECT 'DG' AS retailer, (SELECT count(*) FROM store_item_days) AS n_rows,
  (SELECT count(*) FROM store_item_days) - count(*) AS repeated_rows,
  (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM store_item_days) WHERE DATE IS NOT NULL AND STORE IS NOT NULL AND UPC IS NOT NULL GROUP BY DATE, STORE, UPC HAVING count(*) > 1)) AS conflicting_keys,
  count(*) FILTER (day IS NULL) AS no_day, count(*) FILTER (QTY_SOLD IS NULL) AS no_qty, count(*) FILTER (QTY_SOLD < 0) AS negative_qty,
  min(day) AS first_day, max(day) AS last_day,
  (SELECT coalesce(sum(gaps), 0) FROM (SELECT max(day) - min(day) + 1 - count(DISTINCT day) AS gaps
     FROM (SELECT STORE AS store, DATE AS day FROM store_item_days) WHERE store IS NOT NULL GROUP BY store)) AS missing_store_days
FROM (SELECT *, DATE AS day FROM (SELECT DISTINCT * FROM store_item_days))
UNION ALL
SELECT 'SF' AS retailer, (SELECT count(*) FROM pos_lines) AS n_rows,
  (SELECT count(*) FROM pos_lines) - count(*) AS repeated_rows,
  (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM pos_lines) WHERE FILENAME IS NOT NULL AND ROWNUMBER IS NOT NULL GROUP BY FILENAME, ROWNUMBER HAVING count(*) > 1)) AS conflicting_keys,
  count(*) FILTER (day IS NULL) AS no_day, count(*) FILTER (ITEMQUANTITY IS NULL) AS no_qty, count(*) FILTER (ITEMQUANTITY < 0) AS negative_qty,
  min(day) AS first_day, max(day) AS last_day,
  (SELECT coalesce(sum(gaps), 0) FROM (SELECT max(day) - min(day) + 1 - count(DISTINCT day) AS gaps
     FROM (SELECT STORENUMBER AS store, CASE WHEN TRANSACTIONDATE BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(CAST(TRANSACTIONDATE AS BIGINT) AS VARCHAR), '%Y%m%d') AS DATE) END AS day FROM pos_lines) WHERE store IS NOT NULL GROUP BY store)) AS missing_store_days
FROM (SELECT *, CASE WHEN TRANSACTIONDATE BETWEEN 10000000 AND 99999999 THEN CAST(try_strptime(CAST(CAST(TRANSACTIONDATE AS BIGINT) AS VARCHAR), '%Y%m%d') AS DATE) END AS day FROM (SELECT DISTINCT * FROM pos_lines))
UNION ALL
SELECT 'WG' AS retailer, (SELECT count(*) FROM store_category_days) AS n_rows,
  (SELECT count(*) FROM store_category_days) - count(*) AS repeated_rows,
  (SELECT count(*) FROM (SELECT 1 FROM (SELECT DISTINCT * FROM store_category_days) WHERE DATE IS NOT NULL AND STORE IS NOT NULL AND CATEGORY IS NOT NULL GROUP BY DATE, STORE, CATEGORY HAVING count(*) > 1)) AS conflicting_keys,
  count(*) FILTER (day IS NULL) AS no_day, count(*) FILTER (CAT_QTY_SOLD IS NULL) AS no_qty, count(*) FILTER (CAT_QTY_SOLD < 0) AS negative_qty,
  min(day) AS first_day, max(day) AS last_day,
  (SELECT coalesce(sum(gaps), 0) FROM (SELECT max(day) - min(day) + 1 - count(DISTINCT day) AS gaps
     FROM (SELECT STORE AS store, DATE AS day FROM store_category_days) WHERE store IS NOT NULL GROUP BY store)) AS missing_store_days
FROM (SELECT *, DATE AS day FROM (SELECT DISTINCT * FROM store_category_days))
