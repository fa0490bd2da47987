-- Dates and row counts of three expanding folds of eight dates.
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
)
SELECT * FROM spans
