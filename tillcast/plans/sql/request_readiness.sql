-- How many of each series' requests a window model can answer.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
requests AS (SELECT DISTINCT * FROM forecast_requests),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
grid AS (
    SELECT store, dept, step, ds + CAST((12 - isodow(ds)) % 7 AS INTEGER) + 7 * step AS ds
    FROM (SELECT *, CAST(unnest(range(1, 40)) AS INTEGER) AS step FROM numbered WHERE n >= 52 AND age = 1)
),
counted AS (
    SELECT store, dept, count(*) AS request_count, count(step) AS covered_requests
    FROM requests LEFT JOIN grid USING (store, dept, ds)
    GROUP BY store, dept
)
SELECT store, dept, request_count, coalesce(n, 0) AS history_rows, ds AS last_ds, covered_requests,
       CASE
           WHEN n IS NULL THEN 'unseen'
           WHEN n < 52 THEN 'too_short'
           WHEN covered_requests = 0 THEN 'not_covered'
           WHEN covered_requests < request_count THEN 'partly_covered'
           ELSE 'covered'
       END AS status
FROM counted LEFT JOIN (SELECT * FROM numbered WHERE age = 1) USING (store, dept)
