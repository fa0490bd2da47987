-- Autocorrelation of every series that is not constant, with Bartlett bands.
WITH observed AS (SELECT DISTINCT * FROM sales_history WHERE weekly_sales IS NOT NULL),
numbered AS (
    SELECT *,
           row_number() OVER (PARTITION BY store, dept ORDER BY ds DESC) AS age,
           count(*) OVER (PARTITION BY store, dept) AS n
    FROM observed
),
centred AS (
    SELECT store, dept, age, n, weekly_sales - avg(weekly_sales) OVER series AS d
    FROM numbered
    WINDOW series AS (PARTITION BY store, dept)
    QUALIFY min(weekly_sales) OVER series < max(weekly_sales) OVER series
),
products AS (
    SELECT a.store, a.dept, a.k, a.n, sum(a.d * b.d) AS total
    FROM (SELECT *, unnest(range(53)) AS k FROM centred) a
    JOIN centred b ON b.store = a.store AND b.dept = a.dept AND b.age = a.age + a.k
    GROUP BY ALL
),
correlations AS (
    SELECT *, total / first(total) OVER (PARTITION BY store, dept ORDER BY k) AS acf FROM products
)
SELECT store, dept, CAST(k AS INTEGER) AS lag, n, acf,
       1.959964 * sqrt((1 + 2 * (sum(acf * acf) OVER up_to_lag - acf * acf)) / n) AS acf_band
FROM correlations
WHERE k > 0
WINDOW up_to_lag AS (PARTITION BY store, dept ORDER BY k)
