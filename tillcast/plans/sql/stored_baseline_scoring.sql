-- Baseline forecasts from the history without its newest eight dates, and from all of it.
WITH history AS (SELECT DISTINCT * FROM sales_history),
requests AS (SELECT DISTINCT * FROM forecast_requests),
versions AS (
    SELECT 0 AS version, * FROM history WHERE ds NOT IN (SELECT DISTINCT ds FROM history ORDER BY ds DESC LIMIT 8)
    UNION ALL
    SELECT 1, * FROM history
),
asked AS (SELECT unnest(['production', 'latest']) AS alias, unnest([0, 1]) AS version, * FROM requests),
candidates AS (
    SELECT r.*, past.weekly_sales AS last_year, own.sales AS series_median, by_dept.sales AS dept_median,
           by_store.sales AS store_median, chain.sales AS global_median
    FROM asked r
    LEFT JOIN versions past
        ON past.version = r.version AND past.store = r.store AND past.dept = r.dept AND past.ds = r.ds - 364
    LEFT JOIN (SELECT version, store, dept, median(weekly_sales) AS sales FROM versions GROUP BY ALL) own
        ON own.version = r.version AND own.store = r.store AND own.dept = r.dept
    LEFT JOIN (SELECT version, dept, median(weekly_sales) AS sales FROM versions GROUP BY ALL) by_dept
        ON by_dept.version = r.version AND by_dept.dept = r.dept
    LEFT JOIN (SELECT version, store, median(weekly_sales) AS sales FROM versions GROUP BY ALL) by_store
        ON by_store.version = r.version AND by_store.store = r.store
    LEFT JOIN (SELECT version, median(weekly_sales) AS sales FROM versions GROUP BY ALL) chain
        ON chain.version = r.version
),
scored AS (
    SELECT *,
           coalesce(last_year, series_median, dept_median, store_median, global_median) AS unfloored,
           if(unfloored < 0, 0, unfloored) AS yhat
    FROM candidates
)
SELECT alias, store, dept, ds, version, yhat FROM scored
