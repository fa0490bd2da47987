-- What the metrics log holds after the seasonal baseline's backtest.
WITH history AS (SELECT DISTINCT * FROM sales_history),
dates AS (
    SELECT ds, row_number() OVER (ORDER BY ds DESC) - 1 AS age FROM (SELECT DISTINCT ds FROM history)
),
folds AS (
    SELECT CAST(3 - age // 8 AS INTEGER) AS fold, min(ds) AS valid_start, max(ds) AS valid_end
    FROM dates
    WHERE age < 24
    GROUP BY 1
),
train AS (SELECT fold, history.* FROM history JOIN folds ON ds < valid_start),
valid AS (SELECT fold, history.* FROM history JOIN folds ON ds BETWEEN valid_start AND valid_end),
spans AS (
    SELECT fold, train_start, train_end, valid_start, valid_end, train_rows, valid_rows
    FROM folds
    JOIN (SELECT fold, min(ds) AS train_start, max(ds) AS train_end, count(*) AS train_rows FROM train GROUP BY fold)
        USING (fold)
    JOIN (SELECT fold, count(*) AS valid_rows FROM valid GROUP BY fold) USING (fold)
),
candidates AS (
    SELECT r.*, past.weekly_sales AS last_year, own.sales AS series_median, by_dept.sales AS dept_median,
           by_store.sales AS store_median, chain.sales AS global_median
    FROM valid r
    LEFT JOIN train past
        ON past.fold = r.fold AND past.store = r.store AND past.dept = r.dept AND past.ds = r.ds - 364
    LEFT JOIN (SELECT fold, store, dept, median(weekly_sales) AS sales FROM train GROUP BY ALL) own
        ON own.fold = r.fold AND own.store = r.store AND own.dept = r.dept
    LEFT JOIN (SELECT fold, dept, median(weekly_sales) AS sales FROM train GROUP BY ALL) by_dept
        ON by_dept.fold = r.fold AND by_dept.dept = r.dept
    LEFT JOIN (SELECT fold, store, median(weekly_sales) AS sales FROM train GROUP BY ALL) by_store
        ON by_store.fold = r.fold AND by_store.store = r.store
    LEFT JOIN (SELECT fold, median(weekly_sales) AS sales FROM train GROUP BY ALL) chain
        ON chain.fold = r.fold
),
scored AS (
    SELECT *,
           coalesce(last_year, series_median, dept_median, store_median, global_median) AS unfloored,
           if(unfloored < 0, 0, unfloored) AS yhat
    FROM candidates
),
errors AS (
    SELECT fold,
           sum(if(is_holiday, 5, 1) * abs(weekly_sales - yhat)) / sum(if(is_holiday, 5, 1)) AS wmae,
           avg(abs(weekly_sales - yhat)) AS mae,
           avg(abs(weekly_sales - yhat)) FILTER (is_holiday) AS holiday_wmae_part
    FROM scored
    WHERE weekly_sales IS NOT NULL
    GROUP BY fold
),
report AS (SELECT * FROM spans LEFT JOIN errors USING (fold)),
entries AS (
    SELECT 'fold_' || fold || '_' || unnest(['fold', 'train_rows', 'valid_rows', 'wmae', 'mae', 'holiday_wmae_part'])
               AS metric,
           unnest([fold, train_rows, valid_rows, wmae, mae, holiday_wmae_part]) AS metric_value
    FROM report
    UNION ALL
    SELECT unnest(['cv_wmae_mean', 'cv_wmae_std']), unnest([avg(wmae), stddev_pop(wmae)]) FROM report
)
SELECT metric, 'seasonal_naive_cv' AS run_name, 'classical' AS run_group, 'cross_validation' AS job_type, metric_value
FROM entries
