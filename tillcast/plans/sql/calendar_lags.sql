-- Sales an exact number of weeks earlier.
WITH history AS (SELECT DISTINCT * FROM sales_history)
SELECT r.store, r.dept, r.ds, r.weekly_sales,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 7) AS lag_1,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 14) AS lag_2,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 21) AS lag_3,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 28) AS lag_4,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 56) AS lag_8,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 91) AS lag_13,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 182) AS lag_26,
       max(past.weekly_sales) FILTER (past.ds = r.ds - 364) AS lag_52
FROM history r
LEFT JOIN history past ON past.store = r.store AND past.dept = r.dept AND past.ds BETWEEN r.ds - 364 AND r.ds - 7
GROUP BY ALL
