-- Each model's error beside that of the seasonal baseline as of the same cutoff.
WITH forecasts AS (SELECT DISTINCT * FROM forecast_log),
observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
pairs AS (
    SELECT *, abs(weekly_sales - yhat) AS miss, if(is_holiday, 5, 1) AS weight
    FROM forecasts JOIN observed USING (store, dept, ds)
),
known AS (SELECT * FROM observed JOIN (SELECT DISTINCT cutoff FROM forecasts) ON ds <= cutoff),
candidates AS (
    SELECT r.*, past.weekly_sales AS last_year, own.sales AS series_median, by_dept.sales AS dept_median,
           by_store.sales AS store_median, chain.sales AS global_median
    FROM pairs r
    LEFT JOIN known past
        ON past.cutoff = r.cutoff AND past.store = r.store AND past.dept = r.dept AND past.ds = r.ds - 364
    LEFT JOIN (SELECT cutoff, store, dept, median(weekly_sales) AS sales FROM known GROUP BY ALL) own
        ON own.cutoff = r.cutoff AND own.store = r.store AND own.dept = r.dept
    LEFT JOIN (SELECT cutoff, dept, median(weekly_sales) AS sales FROM known GROUP BY ALL) by_dept
        ON by_dept.cutoff = r.cutoff AND by_dept.dept = r.dept
    LEFT JOIN (SELECT cutoff, store, median(weekly_sales) AS sales FROM known GROUP BY ALL) by_store
        ON by_store.cutoff = r.cutoff AND by_store.store = r.store
    LEFT JOIN (SELECT cutoff, median(weekly_sales) AS sales FROM known GROUP BY ALL) chain
        ON chain.cutoff = r.cutoff
),
scored AS (
    SELECT *,
           coalesce(last_year, series_median, dept_median, store_median, global_median) AS unfloored,
           if(unfloored < 0, 0, unfloored) AS baseline
    FROM candidates
)
SELECT model_name, cutoff, count(*) AS scored_rows, sum(weight * miss) / sum(weight) AS model_wmae,
       sum(weight * abs(weekly_sales - baseline)) / sum(weight) AS naive_wmae,
       model_wmae / nullif(naive_wmae, 0) AS wmae_ratio
FROM scored
WHERE yhat IS NOT NULL AND baseline IS NOT NULL
GROUP BY model_name, cutoff
