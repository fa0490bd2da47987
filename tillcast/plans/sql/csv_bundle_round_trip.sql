-- Size, columns, null cells and date span of the five input tables, which a trip through CSV must not change.
SELECT 'train' AS name, count(*) AS row_count, 5 AS column_count,
       'store, dept, ds, weekly_sales, is_holiday' AS column_names,
       (SELECT count(*) - count(cell)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM sales_history) UNPIVOT INCLUDE NULLS (cell FOR heading IN (*))
       ) AS null_cells,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM sales_history
UNION ALL
SELECT 'test' AS name, count(*) AS row_count, 4 AS column_count,
       'store, dept, ds, is_holiday' AS column_names,
       (SELECT count(*) - count(cell)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM forecast_requests) UNPIVOT INCLUDE NULLS (cell FOR heading IN (*))
       ) AS null_cells,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM forecast_requests
UNION ALL
SELECT 'features' AS name, count(*) AS row_count, 12 AS column_count,
       'store, ds, temperature, fuel_price, markdown1, markdown2, '
           || 'markdown3, markdown4, markdown5, cpi, unemployment, is_holiday' AS column_names,
       (SELECT count(*) - count(cell)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM store_features) UNPIVOT INCLUDE NULLS (cell FOR heading IN (*))
       ) AS null_cells,
       min(ds) AS first_ds, max(ds) AS last_ds
FROM store_features
UNION ALL
SELECT 'stores' AS name, count(*) AS row_count, 3 AS column_count,
       'store, store_type, store_size' AS column_names,
       (SELECT count(*) - count(cell)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM stores) UNPIVOT INCLUDE NULLS (cell FOR heading IN (*))
       ) AS null_cells,
       min(NULL::DATE) AS first_ds, max(NULL::DATE) AS last_ds
FROM stores
UNION ALL
SELECT 'sample_submission' AS name, count(*) AS row_count, 3 AS column_count,
       'id, weekly_sales, line_no' AS column_names,
       (SELECT count(*) - count(cell)
        FROM (SELECT COLUMNS(*)::VARCHAR FROM submission_template) UNPIVOT INCLUDE NULLS (cell FOR heading IN (*))
       ) AS null_cells,
       min(NULL::DATE) AS first_ds, max(NULL::DATE) AS last_ds
FROM submission_template
