-- Count, mean, std, min, quartiles and max of each numeric object_weeks column,
-- rounded half to even on the shortest decimal text of each double.
SELECT 'units_sold' AS "column", count(units_sold) AS count, CAST(round_even(CAST(CAST(avg(units_sold) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST(stddev_samp(units_sold) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS std, CAST(round_even(CAST(CAST(min(units_sold) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST(quantile_cont(units_sold, 0.25) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p25, CAST(round_even(CAST(CAST(quantile_cont(units_sold, 0.5) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p50, CAST(round_even(CAST(CAST(quantile_cont(units_sold, 0.75) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p75, CAST(round_even(CAST(CAST(max(units_sold) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max FROM object_weeks
UNION ALL
SELECT 'revenue' AS "column", count(revenue) AS count, CAST(round_even(CAST(CAST(avg(revenue) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST(stddev_samp(revenue) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS std, CAST(round_even(CAST(CAST(min(revenue) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST(quantile_cont(revenue, 0.25) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p25, CAST(round_even(CAST(CAST(quantile_cont(revenue, 0.5) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p50, CAST(round_even(CAST(CAST(quantile_cont(revenue, 0.75) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p75, CAST(round_even(CAST(CAST(max(revenue) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max FROM object_weeks
UNION ALL
SELECT 'margin' AS "column", count(margin) AS count, CAST(round_even(CAST(CAST(avg(margin) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST(stddev_samp(margin) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS std, CAST(round_even(CAST(CAST(min(margin) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST(quantile_cont(margin, 0.25) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p25, CAST(round_even(CAST(CAST(quantile_cont(margin, 0.5) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p50, CAST(round_even(CAST(CAST(quantile_cont(margin, 0.75) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p75, CAST(round_even(CAST(CAST(max(margin) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max FROM object_weeks
UNION ALL
SELECT 'price' AS "column", count(price) AS count, CAST(round_even(CAST(CAST(avg(price) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST(stddev_samp(price) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS std, CAST(round_even(CAST(CAST(min(price) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST(quantile_cont(price, 0.25) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p25, CAST(round_even(CAST(CAST(quantile_cont(price, 0.5) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p50, CAST(round_even(CAST(CAST(quantile_cont(price, 0.75) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p75, CAST(round_even(CAST(CAST(max(price) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max FROM object_weeks
UNION ALL
SELECT 'promo_flag' AS "column", count(promo_flag) AS count, CAST(round_even(CAST(CAST(avg(promo_flag) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST(stddev_samp(promo_flag) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS std, CAST(round_even(CAST(CAST(min(promo_flag) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST(quantile_cont(promo_flag, 0.25) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p25, CAST(round_even(CAST(CAST(quantile_cont(promo_flag, 0.5) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p50, CAST(round_even(CAST(CAST(quantile_cont(promo_flag, 0.75) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p75, CAST(round_even(CAST(CAST(max(promo_flag) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max FROM object_weeks
UNION ALL
SELECT 'inventory' AS "column", count(inventory) AS count, CAST(round_even(CAST(CAST(avg(inventory) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS mean, CAST(round_even(CAST(CAST(stddev_samp(inventory) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS std, CAST(round_even(CAST(CAST(min(inventory) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS min, CAST(round_even(CAST(CAST(quantile_cont(inventory, 0.25) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p25, CAST(round_even(CAST(CAST(quantile_cont(inventory, 0.5) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p50, CAST(round_even(CAST(CAST(quantile_cont(inventory, 0.75) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS p75, CAST(round_even(CAST(CAST(max(inventory) AS VARCHAR) AS DECIMAL(38, 12)), 2) AS DOUBLE) AS max FROM object_weeks
