-- Per lag, how row lags compare with calendar lags.
WITH history AS (SELECT DISTINCT * FROM sales_history),
positions AS (SELECT *, row_number() OVER (PARTITION BY store, dept ORDER BY ds) AS place FROM history),
compared AS (
    SELECT r.k, by_row.weekly_sales AS a, by_day.weekly_sales AS b
    FROM (SELECT *, unnest([1, 2, 3, 4, 8, 13, 26, 52]) AS k FROM positions) r
    LEFT JOIN positions by_row ON by_row.store = r.store AND by_row.dept = r.dept AND by_row.place = r.place - r.k
    LEFT JOIN history by_day ON by_day.store = r.store AND by_day.dept = r.dept AND by_day.ds = r.ds - 7 * r.k
)
SELECT k AS lag,
       count(*) FILTER (a = b) AS both_equal,
       count(*) FILTER (a <> b) AS both_differ,
       count(*) FILTER (a IS NOT NULL AND b IS NULL) AS row_only,
       count(*) FILTER (a IS NULL AND b IS NOT NULL) AS calendar_only,
       count(*) FILTER (a IS NULL AND b IS NULL) AS neither,
       avg(abs(a - b)) FILTER (a <> b) AS mean_abs_difference
FROM compared
GROUP BY k
