-- Errors of six untrained forecasters on the last 39 values of every long series.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
held AS (SELECT * FROM numbered WHERE n >= 91 AND age <= 39),
means AS (
    SELECT store, dept, 'mean_' || span AS setting, avg(weekly_sales) AS yhat
    FROM (SELECT *, unnest([4, 8, 13, 26, 52]) AS span FROM numbered)
    WHERE age - 39 BETWEEN 1 AND span
    GROUP BY ALL
),
scored AS (
    SELECT held.*, setting, yhat FROM held JOIN means USING (store, dept)
    UNION ALL
    SELECT held.*, 'seasonal', past.weekly_sales
    FROM held JOIN numbered past ON past.store = held.store AND past.dept = held.dept AND past.age = held.age + 52
)
SELECT setting, count(DISTINCT (store, dept)) AS series_count, count(*) AS scored_rows,
       sum(if(is_holiday, 5, 1) * abs(weekly_sales - yhat)) / sum(if(is_holiday, 5, 1)) AS wmae,
       avg(abs(weekly_sales - yhat)) AS mae,
       CAST(row_number() OVER (ORDER BY wmae, setting) AS INTEGER) AS setting_rank
FROM scored
GROUP BY setting
