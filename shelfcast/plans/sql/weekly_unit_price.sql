-- Weekly average selling price per UPC of the store-item feed.
WITH w AS (SELECT UPC, CAST(DATE - CAST(isodow(DATE) - 1 AS INTEGER) AS DATE) AS week,
                  coalesce(CAST(sum(QTY_SOLD) AS DOUBLE), 0) AS qty, coalesce(CAST(sum(NET_SALES) AS DOUBLE), 0) AS net_sales
           FROM store_item_days WHERE DATE IS NOT NULL GROUP BY 1, 2)
SELECT UPC, week, qty, net_sales, CASE WHEN abs(qty) < 1e-10 THEN 0 ELSE net_sales / qty END AS avg_price FROM w
