-- Errors of the fixed linear rule on each fold.
WITH RECURSIVE history AS (SELECT DISTINCT * FROM sales_history),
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
features AS (
    SELECT fold, lag(weekly_sales, 1) OVER series AS lag_1,
           lag(weekly_sales, 2) OVER series AS lag_2,
           lag(weekly_sales, 52) OVER series AS lag_52,
           avg(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS mean_4,
           stddev_samp(weekly_sales) OVER (series ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS std_4
    FROM train
    WINDOW series AS (PARTITION BY fold, store, dept ORDER BY ds)
),
medians AS (
    SELECT fold, coalesce(median(lag_1), 0) AS lag_1,
           coalesce(median(lag_2), 0) AS lag_2,
           coalesce(median(lag_52), 0) AS lag_52,
           coalesce(median(mean_4), 0) AS mean_4,
           coalesce(median(std_4), 0) AS std_4
    FROM features
    GROUP BY fold
),
visits AS (
    SELECT *, row_number() OVER (PARTITION BY fold, store, dept ORDER BY ds) AS visit
    FROM valid JOIN medians USING (fold)
),
starts AS (
    SELECT fold, store, dept, list({'d': ds, 'y': weekly_sales}) AS known FROM train GROUP BY ALL
),
walk AS (
    SELECT fold, store, dept, 0::BIGINT AS visit, NULL::DOUBLE AS yhat, coalesce(known, []) AS known
    FROM (SELECT DISTINCT fold, store, dept FROM valid) LEFT JOIN starts USING (fold, store, dept)
    UNION ALL
    SELECT fold, store, dept, visit, yhat, list_append([r FOR r IN known IF r.d <> ds], {'d': ds, 'y': yhat})
    FROM (
        SELECT fold, store, dept, next.visit, next.ds, known,
               [r.y FOR r IN list_sort([r FOR r IN known IF r.d < next.ds])[-4:]] AS recent,
               greatest(0, 0.6 * coalesce([r.y FOR r IN known IF r.d = next.ds - 7][1], lag_1)
                   - 0.1 * coalesce([r.y FOR r IN known IF r.d = next.ds - 14][1], lag_2)
                   + 0.3 * coalesce([r.y FOR r IN known IF r.d = next.ds - 364][1], lag_52)
                   + 0.2 * coalesce(list_avg(recent), mean_4)
                   - 0.1 * coalesce(list_stddev_samp(recent), std_4)
                   - 200) AS yhat
        FROM walk JOIN visits next USING (fold, store, dept)
        WHERE next.visit = walk.visit + 1
    )
),
scored AS (SELECT fold, weekly_sales, is_holiday, yhat FROM walk JOIN visits USING (fold, store, dept, visit)),
errors AS (
    SELECT fold,
           sum(if(is_holiday, 5, 1) * abs(weekly_sales - yhat)) / sum(if(is_holiday, 5, 1)) AS wmae,
           avg(abs(weekly_sales - yhat)) AS mae,
           avg(abs(weekly_sales - yhat)) FILTER (is_holiday) AS holiday_wmae_part
    FROM scored
    WHERE weekly_sales IS NOT NULL
    GROUP BY fold
)
SELECT * FROM spans LEFT JOIN errors USING (fold)
