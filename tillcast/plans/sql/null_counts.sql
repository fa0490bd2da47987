-- The number and share of nulls in every column of the five input tables.
WITH cells AS (
    SELECT 'sales_history' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_history) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'forecast_requests' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM forecast_requests) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'store_features' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM store_features) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'stores' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stores) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'submission_template' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM submission_template) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       null_count / row_count AS null_share
FROM cells
GROUP BY table_name, column_name
