-- The frozen network's forecasts for the last 39 values of every long series.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
contexts AS (SELECT *, 92 - age AS pos FROM numbered WHERE n >= 91 AND age BETWEEN 40 AND 91),
levels AS (
    SELECT store, dept, avg(weekly_sales) AS m, min(weekly_sales) AS lowest,
           if(lowest = max(weekly_sales), 1, stddev_pop(weekly_sales)) AS s
    FROM contexts
    GROUP BY store, dept
),
inputs AS (
    SELECT store, dept, pos AS input_no, (weekly_sales - m) / s AS plain, -plain AS flipped
    FROM contexts JOIN levels USING (store, dept)
    UNION ALL
    SELECT store, dept, 0, 1, 1 FROM levels
),
hidden AS (
    SELECT store, dept, unit_no AS input_no,
           greatest(sum(weight * plain), 0) - greatest(sum(weight * flipped), 0) AS contrast
    FROM inputs JOIN frozen_weights USING (input_no)
    WHERE layer_no = 1
    GROUP BY store, dept, unit_no
),
-- The second layer's bias is the same for a context and its mirror image, and cancels.
outputs AS (
    SELECT store, dept, unit_no AS step, m + s * sum(weight * contrast) / 2 AS signed,
           if(lowest >= 0, greatest(signed, 0), signed) AS yhat
    FROM hidden JOIN frozen_weights USING (input_no) JOIN levels USING (store, dept)
    WHERE layer_no = 2
    GROUP BY store, dept, unit_no, m, s, lowest
)
SELECT store, dept, ds, step, weekly_sales, is_holiday, yhat
FROM (SELECT *, CAST(40 - age AS INTEGER) AS step FROM numbered) JOIN outputs USING (store, dept, step)
