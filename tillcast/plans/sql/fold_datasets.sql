-- The training and validation rows of each fold.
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
valid AS (SELECT fold, history.* FROM history JOIN folds ON ds BETWEEN valid_start AND valid_end)
SELECT fold, store, dept, ds, 'train' AS split, weekly_sales, is_holiday FROM train
UNION ALL
SELECT fold, store, dept, ds, 'valid', NULL, is_holiday FROM valid
