-- Codes 0..k-1 of each categorical panel column's values in code-point order, NULL as 'None'.
WITH v AS (
  SELECT DISTINCT 'retailer_id' AS "column", coalesce(retailer_id, 'None') AS value FROM object_weeks
  UNION SELECT DISTINCT 'object_id', coalesce(object_id, 'None') FROM object_weeks
  UNION SELECT DISTINCT 'category', coalesce(category, 'None') FROM object_weeks
  UNION SELECT DISTINCT 'brand', coalesce(brand, 'None') FROM object_weeks
  UNION SELECT DISTINCT 'region', coalesce(region, 'None') FROM object_weeks)
SELECT "column", value, CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY value) - 1 AS INTEGER) AS code FROM v
