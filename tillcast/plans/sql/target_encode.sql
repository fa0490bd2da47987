-- Mean and median sales of each request's series, store, department and chain.
WITH history AS (SELECT DISTINCT * FROM sales_history),
requests AS (SELECT DISTINCT * FROM forecast_requests),
encoded AS (
    SELECT *,
           (SELECT avg(weekly_sales) FROM history) AS global_mean,
           (SELECT median(weekly_sales) FROM history) AS global_median
    FROM requests
    LEFT JOIN (
        SELECT store, dept, avg(weekly_sales) AS store_dept_mean, median(weekly_sales) AS store_dept_median
        FROM history
        GROUP BY ALL
    ) USING (store, dept)
    LEFT JOIN (
        SELECT store, avg(weekly_sales) AS store_mean, median(weekly_sales) AS store_median
        FROM history
        GROUP BY ALL
    ) USING (store)
    LEFT JOIN (
        SELECT dept, avg(weekly_sales) AS dept_mean, median(weekly_sales) AS dept_median
        FROM history
        GROUP BY ALL
    ) USING (dept)
)
SELECT * EXCLUDE (is_holiday) FROM encoded
