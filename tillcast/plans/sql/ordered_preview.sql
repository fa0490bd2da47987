-- The first and last five rows in long format.
WITH history AS (SELECT DISTINCT * FROM sales_history),
long AS (SELECT store || '_' || dept AS unique_id, ds, weekly_sales AS y, is_holiday FROM history),
sides AS (
    (SELECT 'head' AS side, * FROM long ORDER BY unique_id, ds LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM long ORDER BY unique_id DESC, ds DESC LIMIT 5)
)
SELECT side, CAST(row_number() OVER (PARTITION BY side ORDER BY unique_id, ds) AS INTEGER) AS row_no, * EXCLUDE (side)
FROM sides
