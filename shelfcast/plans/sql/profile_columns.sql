-- Type, NULLs, distinct values and range of every object_weeks column.
SELECT 'date' AS "column", 'date' AS dtype, count(*) - count(date) AS null_count, round_even(100.0 * (count(*) - count(date)) / count(*), 2) AS null_pct, count(DISTINCT date) AS nunique, CAST(NULL AS DOUBLE) AS min_num, CAST(NULL AS DOUBLE) AS max_num, min(date) AS min_date, max(date) AS max_date FROM object_weeks
UNION ALL
SELECT 'retailer_id' AS "column", 'string' AS dtype, count(*) - count(retailer_id) AS null_count, round_even(100.0 * (count(*) - count(retailer_id)) / count(*), 2) AS null_pct, count(DISTINCT retailer_id) AS nunique, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'object_id' AS "column", 'string' AS dtype, count(*) - count(object_id) AS null_count, round_even(100.0 * (count(*) - count(object_id)) / count(*), 2) AS null_pct, count(DISTINCT object_id) AS nunique, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'category' AS "column", 'string' AS dtype, count(*) - count(category) AS null_count, round_even(100.0 * (count(*) - count(category)) / count(*), 2) AS null_pct, count(DISTINCT category) AS nunique, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'brand' AS "column", 'string' AS dtype, count(*) - count(brand) AS null_count, round_even(100.0 * (count(*) - count(brand)) / count(*), 2) AS null_pct, count(DISTINCT brand) AS nunique, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'region' AS "column", 'string' AS dtype, count(*) - count(region) AS null_count, round_even(100.0 * (count(*) - count(region)) / count(*), 2) AS null_pct, count(DISTINCT region) AS nunique, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'channel' AS "column", 'string' AS dtype, count(*) - count(channel) AS null_count, round_even(100.0 * (count(*) - count(channel)) / count(*), 2) AS null_pct, count(DISTINCT channel) AS nunique, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'units_sold' AS "column", 'double' AS dtype, count(*) - count(units_sold) AS null_count, round_even(100.0 * (count(*) - count(units_sold)) / count(*), 2) AS null_pct, count(DISTINCT units_sold) AS nunique, CAST(min(units_sold) AS DOUBLE), CAST(max(units_sold) AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'revenue' AS "column", 'double' AS dtype, count(*) - count(revenue) AS null_count, round_even(100.0 * (count(*) - count(revenue)) / count(*), 2) AS null_pct, count(DISTINCT revenue) AS nunique, CAST(min(revenue) AS DOUBLE), CAST(max(revenue) AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'margin' AS "column", 'double' AS dtype, count(*) - count(margin) AS null_count, round_even(100.0 * (count(*) - count(margin)) / count(*), 2) AS null_pct, count(DISTINCT margin) AS nunique, CAST(min(margin) AS DOUBLE), CAST(max(margin) AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'price' AS "column", 'double' AS dtype, count(*) - count(price) AS null_count, round_even(100.0 * (count(*) - count(price)) / count(*), 2) AS null_pct, count(DISTINCT price) AS nunique, CAST(min(price) AS DOUBLE), CAST(max(price) AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'promo_flag' AS "column", 'int' AS dtype, count(*) - count(promo_flag) AS null_count, round_even(100.0 * (count(*) - count(promo_flag)) / count(*), 2) AS null_pct, count(DISTINCT promo_flag) AS nunique, CAST(min(promo_flag) AS DOUBLE), CAST(max(promo_flag) AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
UNION ALL
SELECT 'inventory' AS "column", 'double' AS dtype, count(*) - count(inventory) AS null_count, round_even(100.0 * (count(*) - count(inventory)) / count(*), 2) AS null_pct, count(DISTINCT inventory) AS nunique, CAST(min(inventory) AS DOUBLE), CAST(max(inventory) AS DOUBLE), CAST(NULL AS DATE), CAST(NULL AS DATE) FROM object_weeks
