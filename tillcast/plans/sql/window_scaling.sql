-- Each latest context under the standard and the robust scaler.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
contexts AS (SELECT *, CAST(53 - age AS INTEGER) AS pos FROM numbered WHERE n >= 52 AND age <= 52),
spreads AS (
    SELECT store, dept, list(weekly_sales ORDER BY ds) AS context,
           unnest(['standard', 'robust']) AS scaler,
           unnest([avg(weekly_sales), median(weekly_sales)]) AS center,
           unnest([stddev_pop(weekly_sales), mad(weekly_sales)]) AS spread
    FROM contexts
    GROUP BY store, dept
),
scales AS (SELECT *, if(spread = 0, 1, spread) AS scale FROM spreads)
SELECT store, dept, scaler, center, scale, [(x - center) / scale FOR x IN context] AS scaled
FROM scales
