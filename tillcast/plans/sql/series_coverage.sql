-- How many series and rows reach the two minimum lengths.
WITH history AS (SELECT DISTINCT * FROM sales_history),
sizes AS (
    SELECT unnest([52, 91]) AS min_length, count(weekly_sales) AS n FROM history GROUP BY store, dept
)
SELECT min_length, count(*) AS series_total, count(*) FILTER (n >= min_length) AS series_kept,
       count(*) FILTER (n < min_length) AS series_dropped, CAST(sum(if(n >= min_length, n, 0)) AS BIGINT) AS rows_kept
FROM sizes
GROUP BY min_length
